"""A two-level index from URLs to archive records, modeled on the ZipNum indexes of web archives.

The lower level has one line per capture, sorted by a key that begins with the reversed host, in gzip blocks. The upper
level is a sparse index with the first and last key and the byte range of each block. Both are sharded by key range.
A lookup binary-searches the sparse index and reads only the blocks that may contain its keys.
"""

import gzip
import itertools
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8

from tillroll.llm import runtime
from tillroll.llm.warc import to_target_uri
from tillroll.storage import files

BLOCK_LINES = 3000

# Skips the scheme and user info, then captures the host, port, path and query.
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(?::(\d*))?(?=[/?#]|$)([^?#]*)\??([^#]*)"
)
_MANIFEST = "shards.json"
_LINE_SCHEMA = pa.schema({"line": "string"})
_SHARD_SCHEMA = pa.schema({"name": "string", "first": "string", "last": "string"})
_RANGE_SCHEMA = pa.schema(
    {"shard": "string", "low": "string", "high": "string", "url": "string"}
)
_RESULT_SCHEMA = pa.schema(
    dict(
        url="string",
        url_key="string",
        page_id="int64",
        offset="int64",
        length="int64",
        archive="string",
    ),
)


def to_url_key(url: str | None) -> str:
    """Convert a URL to a SURT-style key, so that a site's pages sort together.

    For example, `http://example.com/a?y=2&x=1` becomes `com,example)/a?x=1&y=2`. The key is lowercased and omits the
    scheme, user info, `www.`, default ports and the fragment. Any string produces a key, even if it is not a valid URL.
    """
    host, port, path, query = _URL_PATTERN.match(to_target_uri(url).lower()).groups()
    labels = host.strip(".").removeprefix("www.").split(".")
    host_key = ",".join(reversed(labels)) + (
        "" if port in (None, "", "80", "443") else f":{port}"
    )
    return f"{host_key}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


@dataclass(frozen=True)
class CaptureIndex:
    folder: str
    # The name, first line and last line of each shard, in key order.
    shards: list[dict[str, str]]

    @classmethod
    def build(
        cls, captures_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
    ) -> "CaptureIndex":
        """Build an index of the output of `write_archives` in `folder`, which must be empty and on shared storage.

        Keys include the page ID after the URL, so the captures of a hot URL can be spread across many shards.
        """
        spark = captures_df.sparkSession
        folder = runtime.create_output_folder(spark, folder)
        locations_df = captures_df.select(
            "url", "page_id", "offset", "length", "archive"
        )
        lines_df = runtime.stored(
            runtime.map_batches(locations_df, _build_index_lines, _LINE_SCHEMA)
        )
        shards_df = runtime.map_batches(
            lines_df.orderBy("line"),
            partial(_write_shard, folder, block_lines),
            _SHARD_SCHEMA,
        )
        shards = sorted(
            (row.asDict() for row in shards_df.collect()), key=itemgetter("first")
        )
        files.create_text(spark, f"{folder}/{_MANIFEST}", json.dumps(shards))
        return cls(folder, shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CaptureIndex":
        return cls(
            files.qualify_path(spark, folder),
            json.loads(files.read_text(spark, f"{folder}/{_MANIFEST}")),
        )

    def find(self, requests_df: DataFrame, match: str = "url") -> DataFrame:
        """Look up captures for each requested `url`, returning `url_key`, `page_id`, `offset`, `length` and `archive`.

        `match` is `capture` to match on URL key and `page_id`, `url` to match on URL key alone, `prefix` to match keys
        starting with the request's key, or `domain` to match its host and all subdomains. A null URL matches pages
        without a URL. Duplicate requests return duplicate results, and unmatched requests return no rows.
        """
        if match not in ("capture", "url", "prefix", "domain"):
            raise ValueError(f"Unknown kind of match: {match!r}")
        page_id = col("page_id") if match == "capture" else lit(None)
        normalized_df = requests_df.select(
            make_valid_utf8("url").alias("url"), page_id.cast("long").alias("page_id")
        )
        ranges_df = runtime.map_batches(
            normalized_df, partial(_build_key_ranges, self.shards, match), _RANGE_SCHEMA
        )
        shuffled_df = ranges_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "low"
        )
        return runtime.map_batches(
            shuffled_df, partial(_search_shards, self.folder), _RESULT_SCHEMA
        )


def _build_capture_key(row: dict) -> str:
    return (
        f"{to_url_key(row['url'])} {'-' if row['page_id'] is None else row['page_id']}"
    )


def _build_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = runtime.iter_rows(batches)
    lines = (
        {
            "line": f"{_build_capture_key(row)} {row['offset']} {row['length']} {row['archive']}"
        }
        for row in rows
    )
    return runtime.to_record_batches(lines, _LINE_SCHEMA)


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (row["line"] for row in runtime.iter_rows(batches))
    if not (block := list(itertools.islice(lines, block_lines))):
        return
    shard_name = f"captures-{TaskContext.get().partitionId():06d}"
    block_index = []
    with runtime.task_file(f"{folder}/{shard_name}.cdx.gz") as stream:
        while block:
            offset, length = stream.tell(), stream.write(
                gzip.compress("\n".join([*block, ""]).encode(), 6, mtime=0)
            )
            block_index.append(
                {
                    "first": block[0],
                    "last": block[-1],
                    "offset": offset,
                    "length": length,
                }
            )
            block = list(itertools.islice(lines, block_lines))
    with runtime.task_file(f"{folder}/{shard_name}.json") as stream:
        stream.write(json.dumps(block_index).encode())
    yield pa.record_batch(
        [[shard_name], [block_index[0]["first"]], [block_index[-1]["last"]]],
        schema=_SHARD_SCHEMA,
    )


def _find_overlapping_entries(entries: list[dict], low: str, high: str) -> range:
    """Return the indices of the shard or block entries that overlap the key range [`low`, `high`)."""
    start = bisect_left(entries, low, key=itemgetter("last"))
    return range(start, bisect_left(entries, high, key=itemgetter("first")))


def _get_key_prefixes(request: dict, match: str) -> list[str]:
    """Return the key prefixes of the index lines that match a request."""
    if match == "capture":
        return [f"{_build_capture_key(request)} "]
    key = to_url_key(request["url"])
    if match == "domain":
        return [key.partition(")")[0] + delimiter for delimiter in "),:"]
    return [f"{key} " if match == "url" else key]


def _build_key_ranges(
    shards: list[dict], match: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_ranges() -> Iterator[dict]:
        for request in runtime.iter_rows(batches):
            for low in _get_key_prefixes(request, match):
                high = low[:-1] + chr(ord(low[-1]) + 1)
                for shard_id in _find_overlapping_entries(shards, low, high):
                    yield {
                        "shard": shards[shard_id]["name"],
                        "low": low,
                        "high": high,
                        "url": request["url"],
                    }

    return runtime.to_record_batches(iter_ranges(), _RANGE_SCHEMA)


def _search_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_name, requests in itertools.groupby(
        runtime.iter_rows(batches), itemgetter("shard")
    ):
        yield from runtime.to_record_batches(
            _search_shard(f"{folder}/{shard_name}", requests), _RESULT_SCHEMA
        )


def _search_shard(path_prefix: str, requests: Iterator[dict]) -> Iterator[dict]:
    """Yield matching captures from one shard. Requests arrive in key order, so those in the same block share a read."""
    with runtime.open_file(f"{path_prefix}.json") as stream:
        block_index = json.loads(stream.read())
    with runtime.open_file(f"{path_prefix}.cdx.gz") as stream:

        @lru_cache(maxsize=4)
        def read_block(block_id: int) -> list[str]:
            compressed = stream.read_at(
                block_index[block_id]["length"], block_index[block_id]["offset"]
            )
            return gzip.decompress(compressed).decode().split("\n")[:-1]

        for request in requests:
            for lines in map(
                read_block,
                _find_overlapping_entries(block_index, request["low"], request["high"]),
            ):
                for line in lines[
                    bisect_left(lines, request["low"]) : bisect_left(
                        lines, request["high"]
                    )
                ]:
                    key, page_id, offset, length, archive = line.split(" ", 4)
                    numeric_fields = (
                        None if field == "-" else int(field)
                        for field in (page_id, offset, length)
                    )
                    yield dict(
                        zip(
                            _RESULT_SCHEMA.names,
                            (request["url"], key, *numeric_fields, archive),
                        )
                    )
