"""Small randomized tables of the edge-case values most likely to break a job.

All data is synthetic, including the deliberately corrupted text. Keys are sampled from small pools,
each with one hot key, to produce duplicates, ties and orphaned references.
"""

import math
import random
from datetime import date, datetime

from escapecast.domain import CATEGORICAL_FEATURES, INDICATOR_FEATURES

NAMES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "10",
    "2",
    "é",
    "ｚ",
    "🙂",
    "o'neil",
    "back\\slash",
    "x=y",
    "${a}",
]
TEXTS = [
    None,
    "",
    "  ",
    "\x00",
    "nul\x00led, \"quoted\" and 'single'",
    "line one\r\nline two\n",
    "bare\rreturn",
    "ends with a backslash\\",
    "Crashes\\ncrashed CRASHING retries retry pass my yes sees seeing eyed keys dyes",
    "café İstanbul ΟΔΟΣ straße 𝒜𝒜s 𝒜 １２ ٣٤",
    "the user 42 x a=b c++ c+ ___ a_b *ptr 4k",
    "# looks like a comment",
    " ".join(f"word{i % 170}ing" for i in range(400)),
]
TIMESTAMPS = [
    None,
    datetime(2015, 12, 31, 23, 59, 59, 999999),
    datetime(2016, 1, 1),
    datetime(2016, 10, 16, 0, 30),
    datetime(2017, 5, 31, 23, 59, 59, 999999),
    datetime(2017, 6, 1),
    datetime(2018, 1, 1),
    datetime(2018, 2, 17, 23, 30, 0, 1),
    datetime(2018, 5, 31, 23, 59, 59, 999999),
    datetime(2018, 6, 1),
]
WEEKS = [
    date(2015, 12, 26),
    date(2016, 1, 2),
    date(2017, 6, 3),
    date(2017, 6, 7),
    date(2018, 5, 26),
    date(2018, 6, 2),
]
LOAD_DATES = [
    date(2016, 1, 4),
    date(2017, 6, 4),
    date(2017, 6, 5),
    date(2018, 6, 3),
    date(2018, 6, 4),
]
NUMBERS = [None, math.nan, math.inf, -1.0, 0.0, 0.5, 30.0, 41.0, 42.0, 1e5, 1e9]
FLAGS = [None, 0, 0, 1, 1, 2]
PROJECTS = [None, "", "a.b", "a_b", "A.b", "sec.x", "ops.manuals", "p/é", "lone"]
FAMILIES = [None, "", "One", "One ", "Tél/Edge"]
IDENTIFIERS = ["DFT1"] * 12 + [f"DFT{i}" for i in range(30)]
IDS = [1] * 12 + list(range(30))
QUERY_IDS = [1] * 4 + list(range(8))


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for all twelve input tables."""
    rng = random.Random(seed)

    def make_rows(num_rows: int, **pools: list) -> list[dict]:
        return [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(num_rows)
        ]

    def add_unique_ids(column: str, rows: list[dict], format_id=int) -> list[dict]:
        return [
            {**row, column: format_id(n)}
            for n, row in zip(rng.sample(range(len(rows)), len(rows)), rows)
        ]

    def make_struct_arrays(**pools: list) -> list:
        return [None, [], [None]] + [
            make_rows(rng.randint(1, 3), **pools) for _ in range(12)
        ]

    enabled_flags = ["Y"] * 8 + ["y", None]
    refs = [None, "01", "1.0", " 1", *map(str, range(4))]
    sr_numbers = [None, " 1", "01", *map(str, IDS)]
    order_numbers = ["O1"] * 4 + [f"O{n}" for n in range(8)]
    small_pool = [None, "1", "1", "2"]
    defects = make_rows(
        240,
        **dict.fromkeys(CATEGORICAL_FEATURES, NAMES)
        | {"project": PROJECTS, "is_customer_visible": ["Y", "Y", "y"]},
        **dict.fromkeys([*INDICATOR_FEATURES, "cfd_indic", "ifd_cfd_indic"], FLAGS),
        **dict.fromkeys(["headline", "description", "attribute"], TEXTS),
        **dict.fromkeys(
            ["priority_code", "version_text", "found_during", "assigner"], NAMES
        ),
        identifier=IDENTIFIERS,
        defect_id=IDS,
        duplicate_of=[None] * 12 + ["DFT99"] + IDENTIFIERS,
        severity_code=[None, 1, 3, 6],
        age=NUMBERS,
        sr_count=[None, 0, 1, 2, 3],
        tickets_count=NUMBERS,
        lifecycle_state_code=[None, "r", "A", *"CJUDMRV"],
        submitted_at=TIMESTAMPS,
        converted_at=TIMESTAMPS,
    )
    catalog = make_rows(
        90,
        **dict.fromkeys(
            ["view_enabled", "bu_enabled", "query_enabled", "scoring_enabled"],
            enabled_flags,
        ),
        entry_kind=["config"] * 4 + ["definition"] * 4 + ["user"],
        view_id=[None, 0, 1, 1],
        query_id=[None, 9, *QUERY_IDS],
        view_ref=refs + ["1"] * 6,
        query_ref=refs,
        bu_name=[
            None,
            "",
            "Edge Devices",
            "Platform Services East",
            "Platform Services West",
            "Réseau/A",
        ],
        view_name=NAMES,
        cutoff=[None, "", "0", "0.35", " 0.6 ", "0.5\n", ".5", "1e1", "n/a"],
    )
    analyses = make_rows(
        90,
        case_type=["FA", "RC"],
        parent_number=[None, *[f"A{n}" for n in IDS]],
        sr_number=sr_numbers,
        service_order_number=[None, *order_numbers],
        product_family=FAMILIES,
        closure_code=["Fault Isolated"] * 6 + ["fault isolated", None],
        originated_at=TIMESTAMPS,
        review_summary=TEXTS,
        affected_items=make_struct_arrays(
            item_number=small_pool,
            failure_mode=NAMES,
            manufacturer=small_pool,
            part_number=NAMES[:6],
        ),
    )
    order_lines = make_struct_arrays(
        item_name=NAMES, line_category=["RETURN", "RETURN", "return", None]
    )
    orders = make_rows(
        30, order_number=order_numbers, sr_number=sr_numbers, order_lines=order_lines
    )
    weekly_pools = {"defect_id": IDS, "week_end_date": WEEKS, "loaded_on": LOAD_DATES}
    return {
        "defects": add_unique_ids("record_id", defects),
        "query_catalog": add_unique_ids("entry_id", catalog),
        "analysis_cases": add_unique_ids("analysis_number", analyses, "A{}".format),
        "return_orders": add_unique_ids("header_id", orders),
        "project_clusters": make_rows(
            12, cluster_code=[-5, 10, 30], project=PROJECTS[1:-1]
        ),
        "tracker_dump": _make_export_lines(rng),
        "query_members": make_rows(
            300, **weekly_pools, query_id=QUERY_IDS, disposed_indic=FLAGS
        )
        + make_rows(
            40,
            **weekly_pools | {"defect_id": IDS[14:]},
            query_id=list(range(10, 40)),
            disposed_indic=FLAGS,
        ),
        "defect_snapshots": make_rows(
            400,
            **weekly_pools,
            **dict.fromkeys(["ifd_indic", "cfd_indic"], FLAGS),
            engineer=NAMES,
            manager=small_pool,
            severity_code=[None, 1, 3, 4],
        ),
        "defect_audit": make_rows(
            400,
            identifier=[*IDENTIFIERS, "DFT99", "dft1"],
            modified_at=TIMESTAMPS,
            field_name=["Found", "Found", "Component", "Component", "found"],
            old_value=small_pool,
            new_value=["customer-use", "customer-use", "customer-use ", None, "a"],
        ),
        "case_details": make_rows(
            120,
            sr_number=IDS,
            case_number=[None, *IDS],
            product_family=FAMILIES,
            hardware_family=FAMILIES,
            rma_count=FLAGS,
            created_at=TIMESTAMPS,
            problem_summary=TEXTS[:6],
            defect_identifier=[None, "DFT99", *IDENTIFIERS],
        ),
        "incidents": make_rows(
            50,
            incident_id=IDS,
            incident_number=IDS,
            case_number=[None] * 8 + IDS,
            incident_status=[None, "escalated", "open", "Escalated"],
            created_at=TIMESTAMPS,
            updated_at=TIMESTAMPS,
        ),
        "case_notes": 2
        * make_rows(
            70,
            case_number=[None] * 8 + IDS,
            source_object_id=[None, *IDS],
            note_type=TEXTS[:4],
            notes=TEXTS[:8],
            notes_detail=TEXTS[:-1],
            updated_at=TIMESTAMPS,
        ),
    }


def _make_export_lines(rng: random.Random) -> list[dict]:
    numbers = [
        "",
        " ",
        " 3 ",
        "3\r",
        "1,000",
        "2.50",
        "2.",
        "-1",
        "1234567890",
        "٣",
        "two",
    ]
    dates = [
        "",
        "2016-02-29",
        "2015-02-29",
        "02-30-2016",
        "12-31-2016 ",
        "991231",
        "161301",
        "2016-1-2",
        "160102\r",
    ]

    def make_line() -> str:
        fields = [
            rng.choice(pool)
            for pool in (
                IDENTIFIERS,
                PROJECTS[1:],
                NAMES[1:],
                numbers,
                "CR",
                dates,
                numbers,
            )
        ]
        record = "##FS##".join([*fields, "a, 'note'"])
        return rng.choice(
            [record] * 6
            + [f'"{record}', f"{record}##FS##", "", "", "more, text\r", "DFT in a note"]
        )

    lines = [
        {
            "export_id": export_id,
            "line_no": line_no,
            "line_text": "banner" if line_no <= export_id else make_line(),
        }
        for export_id, num_lines in ((0, 150), (1, 1), (7, 30))
        for line_no in range(1, num_lines + 1)
    ]
    return rng.sample(lines, len(lines))


def make_edge_case_embeddings(seed: int) -> list[dict]:
    """Generate low-dimensional embeddings with frequent ties, including null, zero and non-finite vectors."""
    rng = random.Random(seed)
    valid_vectors = [[rng.randint(-4, 8) / 8 for _ in range(3)] for _ in range(40)]
    vectors = [
        *valid_vectors,
        None,
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, math.inf],
    ]
    return [
        {
            "vec_id": n,
            "embedding": rng.choice(vectors),
            "label": rng.choice([None, 0, 0, 0, 1, 1, 9]),
        }
        for n in range(501)
    ]
