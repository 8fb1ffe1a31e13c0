"""A two-level index from URLs to their captures.

Each index line starts with a URL key whose host is reversed so that a domain's pages sort together. Lines are
sorted across shard files and stored in independently compressed blocks. Each shard has a sparse block index with one
entry per block. A lookup binary-searches the shards and their block indexes, and reads only the blocks it needs.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from escapecast.llm.archive_files import MemberReader, resolve_folder_uri, write_members
from escapecast.llm.batches import map_rows, map_texts
from escapecast.llm.warc import LOCATION_SCHEMA
from escapecast.llm.warc_records import encode_target_uri
from escapecast.workspace import materialize

# These two limits bound the size of the shard list that is sent to executors with each lookup.
MAX_SHARDS = 50_000
MAX_KEY_LENGTH = 512

_CAPTURE_SCHEMA = (
    f"page_id long, url string, {LOCATION_SCHEMA}, original struct<{LOCATION_SCHEMA}>"
)
_SHARD_SCHEMA = f"first string, last string, {LOCATION_SCHEMA}"
_URL_PATTERN = re.compile(
    r"""(?:[a-z][a-z0-9+.-]*://)? (?:[^/?\#@]*@)? (?:www\d*\.)?
        (?P<host>[^/?\#]*?) \.? (?P<port>:\d+)? (?=[/?\#]|$) (?P<path>[^?\#]*) \?? (?P<query>[^\#]*)""",
    re.VERBOSE,
)
# Keys are printable ASCII, in which "!" sorts first, "*" follows ")" and "-" follows ",".
_KEY_RANGES = {
    "exact": lambda key: (key, key + "!"),
    "prefix": lambda key: (key, key + "\x7f"),
    "host": lambda key: (key.partition(")")[0] + ")", key.partition(")")[0] + "*"),
    "domain": lambda key: (key.partition(")")[0] + ")", key.partition(")")[0] + "-"),
}


def url_key(url: str | None) -> str:
    """``https://www.Example.com/a?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``.

    The scheme, user, default port and fragment do not count. A very long key ends in a digest of itself.
    """
    host, port, path, query = _URL_PATTERN.match(encode_target_uri(url).lower()).groups(
        ""
    )
    key = (
        ",".join(reversed(host.split(".")))
        + ("" if port in (":80", ":443") else port)
        + ")"
        + (path or "/")
    )
    if query:
        key += "?" + "&".join(sorted(query.split("&")))
    return (
        key
        if len(key) <= MAX_KEY_LENGTH
        else key[: MAX_KEY_LENGTH - 32] + xxh3_128_hexdigest(key)
    )


def build_index(captures: DataFrame, folder: str, block_lines: int = 1024) -> None:
    """Index the output of ``write_archives`` in a new ``folder``. Empty input produces an empty index.

    One URL's captures may span multiple blocks and shards, so a hot key does not cause task skew.
    """
    folder_uri = resolve_folder_uri(captures.sparkSession, folder)
    keys = map_texts(
        "url",
        lambda urls: pa.array(map(url_key, urls.to_pylist()), pa.string()),
        "string",
    )
    lines = materialize(
        captures.select(F.concat_ws(" ", keys, F.to_json(F.struct("*"))).alias("line"))
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        if first_row := next(rows, None):
            yield _write_shard(
                (row["line"] for row in chain([first_row], rows)),
                folder_uri,
                block_lines,
            )

    sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
    map_rows(sorted_lines, write_partition, _SHARD_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def look_up(
    urls: DataFrame, folder: str, match: str = "exact", url_col: str = "url"
) -> DataFrame:
    """Look up captures for any number of URLs, returning each capture once per distinct matching key.

    ``match`` is ``exact``, ``prefix``, ``host``, or ``domain`` (a host and its subdomains). A null URL
    matches captures with no URL, and an unknown URL returns no rows.
    """
    if match not in _KEY_RANGES:
        raise ValueError(f"match is one of {list(_KEY_RANGES)}")
    spark = urls.sparkSession
    folder_uri = resolve_folder_uri(spark, folder)
    shard_rows = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .head(MAX_SHARDS + 1)
    )
    if len(shard_rows) > MAX_SHARDS:
        raise ValueError(
            f"the index has over {MAX_SHARDS} shards; build it with fewer shuffle partitions"
        )
    shards = sorted(map(tuple, shard_rows))

    def to_key_ranges(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            dict(zip(("low", "high"), _KEY_RANGES[match](url_key(row["url"]))))
            for row in rows
        )

    def find_blocks(ranges: Iterator[dict]) -> Iterator[dict]:
        reader = MemberReader(folder_uri)
        read_block_index = lru_cache(2)(
            lambda *location: json.loads(reader.read(*location))
        )
        for key_range in ranges:
            for _, _, *location in _find_overlapping_entries(shards, **key_range):
                for _, _, file, offset, length in _find_overlapping_entries(
                    read_block_index(*location), **key_range
                ):
                    yield {
                        **key_range,
                        "file": file,
                        "offset": offset,
                        "length": length,
                    }

    def read_blocks(requests: Iterator[dict]) -> Iterator[dict]:
        reader = MemberReader(folder_uri)
        for location, block_requests in groupby(
            requests, itemgetter("file", "offset", "length")
        ):
            lines = reader.read(*location).decode().splitlines()
            for request in block_requests:
                for line in lines[
                    bisect_left(lines, request["low"]) : bisect_left(
                        lines, request["high"]
                    )
                ]:
                    yield {"capture": line.partition(" ")[2]}

    ranges = map_rows(
        urls.select(F.col(url_col).alias("url")),
        to_key_ranges,
        "low string, high string",
    ).distinct()
    sorted_ranges = (
        materialize(ranges).repartitionByRange("low").sortWithinPartitions("low")
    )
    blocks = map_rows(
        sorted_ranges, find_blocks, f"low string, high string, {LOCATION_SCHEMA}"
    )
    sorted_blocks = blocks.hint("rebalance", "file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    captures = map_rows(sorted_blocks, read_blocks, "capture string")
    return captures.select(F.inline(F.array(F.from_json("capture", _CAPTURE_SCHEMA))))


def _write_shard(lines: Iterator[str], folder: str, block_lines: int) -> dict:
    """Write sorted lines as blocks plus a block index, and return the shard's key range and index location."""
    key_ranges = []

    def iter_blocks() -> Iterator[bytes]:
        for block in batched(lines, block_lines):
            key_ranges.append((block[0].partition(" ")[0], block[-1].partition(" ")[0]))
            yield "\n".join([*block, ""]).encode()

    file, byte_ranges = write_members(folder, ".cdxj.gz", iter_blocks())
    block_index = json.dumps(
        [
            [*key_range, file, *byte_range]
            for key_range, byte_range in zip(key_ranges, byte_ranges)
        ]
    )
    file, [(offset, length)] = write_members(
        folder, ".directory.gz", [block_index.encode()]
    )
    return {
        "first": key_ranges[0][0],
        "last": key_ranges[-1][1],
        "file": file,
        "offset": offset,
        "length": length,
    }


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those that overlap [low, high)."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_left(
            entries, high, key=itemgetter(0)
        )
    ]
