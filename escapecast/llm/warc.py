"""Write pages to WARC archives and read individual records back by byte range."""

from collections.abc import Iterator
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.llm.archive_files import MemberReader, resolve_folder_uri, write_members
from escapecast.llm.batches import map_rows
from escapecast.llm.corpus import select_as, null_to_empty
from escapecast.llm.prefilter import (
    filter_possible_matches,
    filter_definite_non_matches,
)
from escapecast.llm.warc_records import (
    REVISIT,
    format_record,
    compute_payload_digest,
    parse_record,
    encode_target_uri,
)
from escapecast.operators.joins import lookup_join
from escapecast.operators.relational import union_tables
from escapecast.operators.sizing import shuffle_partitions
from escapecast.workspace import materialize

LOCATION_SCHEMA = "file string, offset long, length long"

# Log2 of the block size in bytes. Records that start in the same block of an archive are read in order by one task.
_STRETCH_BITS = 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**29,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row into ``.warc.gz`` files of about ``archive_bytes`` before compression.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes the
    response record and the rest become revisit records. Null ids sort lowest, and all rows tied for the largest id
    become responses. Null HTML is written as an empty payload, and a missing URL as ``about:blank``.
    ``captured_at`` is in UTC. Payloads are never truncated or split across records.

    Returns the captures: ``page_id, url, file, offset, length``, plus the ``original`` record's location for revisits.
    Only the files listed there are part of the output. Other input columns are ignored, and empty input writes no files.
    """
    folder_uri = resolve_folder_uri(pages.sparkSession, folder)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    payload = null_to_empty(html_col).cast("binary")
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    page_id = F.col(id_col).cast("long")
    hashed_pages = select_as(
        pages,
        page_id=page_id,
        url=F.col(url_col),
        payload=payload,
        content=content_hash,
    )
    content_groups = hashed_pages.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("newest"), F.count("*").alias("rows")
    )
    duplicates = materialize(
        content_groups.filter(F.isnotnull("content") & (F.col("rows") > 1))
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("newest.page_id")), F.col("newest")
    )
    candidates = lookup_join(
        filter_possible_matches(hashed_pages, duplicates, "content"),
        duplicates,
        ["content"],
        "left",
    )
    candidates = candidates.select(*hashed_pages.columns, original.alias("original"))
    pages_to_write = union_tables(
        filter_definite_non_matches(hashed_pages, duplicates, "content"), candidates
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            yield from _write_archive(
                chain([first_row], rows), folder_uri, warc_date, archive_bytes
            )

    captures = map_rows(
        pages_to_write,
        write_partition,
        f"page_id long, url string, content binary, revisit boolean, {LOCATION_SCHEMA}",
    )
    return materialize(_resolve_revisits(materialize(captures)))


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's record, returning ``page_id, url, record_type, refers_to, payload``.

    For a revisit, ``payload`` comes from the original record and ``refers_to`` is the original's page id.
    Reading fails if a payload does not match its record's digest.
    """
    folder_uri = resolve_folder_uri(captures.sparkSession, folder)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        reader = MemberReader(folder_uri)
        for capture in rows:
            record = original = parse_record(
                reader.read(capture["file"], capture["offset"], capture["length"])
            )
            if is_revisit := record.fields["WARC-Type"] == REVISIT:
                original = parse_record(reader.read(*capture["original"].values()))
            if (
                compute_payload_digest(original.payload)
                != record.fields["WARC-Payload-Digest"]
            ):
                raise ValueError(f"the payload of {capture} does not match its digest")
            yield {
                "page_id": record.page_id,
                "url": record.fields["WARC-Target-URI"],
                "record_type": record.fields["WARC-Type"],
                "refers_to": original.page_id if is_revisit else None,
                "payload": original.payload,
            }

    locations = captures.select("file", "offset", "length", "original")
    num_partitions = shuffle_partitions(captures.sparkSession)
    block_id = F.shiftright("offset", _STRETCH_BITS)
    sorted_locations = locations.repartition(
        num_partitions, "file", block_id
    ).sortWithinPartitions("file", "offset")
    return map_rows(
        sorted_locations,
        read_partition,
        "page_id long, url string, record_type string, refers_to long, payload binary",
    )


def _write_archive(
    pages: Iterator[dict], folder_uri: str, warc_date: str, archive_bytes: int
) -> list[dict]:
    """Write pages from the iterator until one archive is full, and return their captures."""
    captures = []

    def generate_records() -> Iterator[bytes]:
        total_bytes = 0
        while total_bytes < archive_bytes and (page := next(pages, None)):
            yield (record := format_record(page, warc_date))
            total_bytes += len(record)
            url = encode_target_uri(page["url"])
            is_revisit = bool(page["original"])
            captures.append(
                {
                    "page_id": page["page_id"],
                    "url": url,
                    "content": page["content"],
                    "revisit": is_revisit,
                }
            )

    file, byte_ranges = write_members(folder_uri, ".warc.gz", generate_records())
    return [
        {**capture, "file": file, "offset": offset, "length": length}
        for capture, (offset, length) in zip(captures, byte_ranges)
    ]


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    responses = captures.filter(~F.col("revisit"))
    revisits = captures.filter("revisit")
    originals = responses.groupBy("content").agg(
        F.min(F.struct("file", "offset", "length")).alias("original")
    )
    return union_tables(responses, lookup_join(revisits, originals, ["content"])).drop(
        "content", "revisit"
    )
