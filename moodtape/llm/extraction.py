"""Extract the main text of web pages using wrapper induction over all pages of each host."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from moodtape.execution import Materializer, materialize, working_tables
from moodtape.llm.batches import (
    Batches,
    Columns,
    map_chunks,
    map_partitions,
    rows_to_columns,
)
from moodtape.llm.documents import whole_text
from moodtape.llm.wrappers import (
    RARE_SLOT_RATIO,
    Slot,
    branches,
    main_text,
    match_trees,
)
from moodtape.operators.skew import join_lookup

_CHUNK_BYTES = 8 * 2**20
_NUM_SALT_BUCKETS = 256
_WRAPPERS_PER_BATCH = 1000
_PARTIAL_WRAPPER_SCHEMA = "host string, lane int, wrapper string"
_BRANCH_SCHEMA = "host string, page_key long, tree string"
_READERS = {"html": Slot.of_page, "tree": Slot.from_json}


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce a JSON ``wrapper`` for each ``host``, which can be stored and applied to new pages.

    Pages are merged map-side into partial wrappers, so no HTML is shuffled. Those are merged per
    salt bucket and then per host, which spreads a skewed host across many tasks.

    Structure found on few of a host's pages, such as a rare layout, is induced from those pages
    only. Each such branch gets its own row, whose ``host`` ends in a slash and the branch name.
    """
    rows = _with_host(pages)
    host_wrappers = _induce_host_wrappers(rows)
    with working_tables(pages.sparkSession) as materializer:
        levels = (
            level
            for _, level in _branch_levels(
                rows, host_wrappers, materializer, induce=True
            )
        )
        return materialize(reduce(DataFrame.unionByName, levels, host_wrappers))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for every row.

    Each page is aligned with its host's wrapper. Text at the same position on all of the host's
    pages is treated as template. Of the rest, the article is the subtree with the title and most of
    the variable text, excluding link lists and elements marked as boilerplate (menus, ads, comments
    and so on). Its blocks are whitespace-normalized and joined with LF in page order. A layout's
    template is detected however small its share of the host's pages.

    A null or empty ``html`` produces an empty text. A page whose ``url`` is null or has no known
    host is processed without a wrapper. Duplicate pages don't cause their article to be classified
    as template, and rows with a null or duplicate id are treated like any others.
    """
    rows = _with_host(pages)
    host_wrappers = _induce_host_wrappers(rows) if wrappers is None else wrappers
    with working_tables(pages.sparkSession) as materializer:
        branch_dfs = [
            join_lookup(trees.drop("tree"), level, ["host"])
            for trees, level in _branch_levels(
                rows, host_wrappers, materializer, induce=wrappers is None
            )
        ]
        rows = join_lookup(rows, host_wrappers, ["host"], "left")
        if branch_dfs:
            branch_set = collect_set(struct("host", "wrapper")).alias("branches")
            page_branches = materialize(
                reduce(DataFrame.union, branch_dfs).groupBy("page_key").agg(branch_set)
            )
            rows = join_lookup(
                rows.select("*", _page_key()), page_branches, ["page_key"], "left"
            )
    texts = map_chunks(
        rows, _extract_chunk_text, "page_id long, url string, text string", "html"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _induce_host_wrappers(pages: DataFrame) -> DataFrame:
    salt = pmod(xxhash64("page_id", "url"), lit(_NUM_SALT_BUCKETS)).alias("lane")
    pages = pages.filter(col("host") != "").select("host", salt, "html")
    return materialize(
        _merge_wrappers_by_host(
            map_chunks(
                pages,
                _induce_partial_wrappers,
                _PARTIAL_WRAPPER_SCHEMA,
                "html",
                _CHUNK_BYTES,
            )
        )
    )


def _merge_wrappers_by_host(wrappers: DataFrame) -> DataFrame:
    for keys in (("host", "lane"), ("host",)):
        sorted_df = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "lane", "wrapper"
        )
        merge = partial(_merge_wrapper_partition, is_last="lane" not in keys)
        wrappers = map_partitions(sorted_df, merge, _PARTIAL_WRAPPER_SCHEMA)
    return wrappers.drop("lane")


def _branch_levels(
    rows: DataFrame, wrappers: DataFrame, materializer: Materializer, induce: bool
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield page branches and their wrappers, descending one level at a time until none remain.

    Branch wrappers are induced if ``induce`` is set, and otherwise taken from ``wrappers``.
    """
    rows = join_lookup(rows.select("host", _page_key(), "html"), wrappers, ["host"])
    trees = materializer(
        map_chunks(
            rows, partial(_extract_branches, column="html"), _BRANCH_SCHEMA, "html"
        )
    )
    while not trees.isEmpty():
        if induce:
            rows = trees.withColumn("lane", pmod("page_key", lit(_NUM_SALT_BUCKETS)))
            merge = partial(_induce_partial_wrappers, column="tree")
            wrappers = materializer(
                _merge_wrappers_by_host(
                    map_chunks(
                        rows, merge, _PARTIAL_WRAPPER_SCHEMA, "tree", _CHUNK_BYTES
                    )
                )
            )
        yield trees, wrappers
        rows = join_lookup(trees, wrappers, ["host"])
        trees = materializer(
            map_chunks(
                rows, partial(_extract_branches, column="tree"), _BRANCH_SCHEMA, "tree"
            )
        )


def _page_key() -> Column:
    return xxhash64("page_id", "url", "html").alias("page_key")


def _with_host(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    host = lower(
        regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    )
    host = coalesce(host, lit("")).alias("host")
    return pages.select(col("page_id").cast("long"), url, whole_text("html"), host)


def _merge_wrappers(wrappers: Iterable[Slot]) -> Slot:
    """Merge wrappers pairwise in a balanced tree, so layouts seen late can accumulate support."""
    stack: list[Slot] = []
    for count, wrapper in enumerate(wrappers, 1):
        for _ in range((count & -count).bit_length() - 1):
            wrapper = stack.pop().merge(wrapper)
        stack.append(wrapper)
    while len(stack) > 1:
        stack[-2].merge(stack.pop())
    return stack[0]


def _induce_partial_wrappers(chunk: pa.RecordBatch, column: str = "html") -> Columns:
    rows_by_host = defaultdict(list)
    for row, host in enumerate(chunk["host"].to_pylist()):
        rows_by_host[host].append(row)
    return {
        "host": list(rows_by_host),
        "lane": chunk["lane"].take([rows[0] for rows in rows_by_host.values()]),
        "wrapper": [
            _merge_wrappers(
                _READERS[column](chunk[column][row].as_py()) for row in rows
            ).to_json()
            for rows in rows_by_host.values()
        ],
    }


def _merge_wrapper_partition(batches: Batches, is_last: bool) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    merged = []
    for host, host_rows in groupby(rows, itemgetter("host")):
        wrapper = _merge_wrappers(
            Slot.from_json(host_row["wrapper"]) for host_row in host_rows
        )
        merged.append((host, 0, (wrapper.settle() if is_last else wrapper).to_json()))
        if len(merged) == _WRAPPERS_PER_BATCH:
            yield rows_to_columns(merged, ("host", "lane", "wrapper"))
            merged = []
    yield rows_to_columns(merged, ("host", "lane", "wrapper"))


def _extract_branches(chunk: pa.RecordBatch, column: str) -> Columns:
    load_wrapper = lru_cache(maxsize=256)(Slot.from_json)
    branch_rows = []
    for row in _iter_rows(chunk):
        if (wrapper := load_wrapper(row["wrapper"])).pages > RARE_SLOT_RATIO:
            host, slash, branch_name = row["host"].partition("/")
            pairs = match_trees(_READERS[column](row[column]), wrapper)
            for path, tree in branches(pairs, slash + branch_name):
                branch_rows.append((host + path, row["page_key"], tree.to_json()))
    return rows_to_columns(branch_rows, ("host", "page_key", "tree"))


def _extract_chunk_text(chunk: pa.RecordBatch) -> Columns:
    load_wrapper = lru_cache(maxsize=256)(
        lambda json_str: json_str and Slot.from_json(json_str)
    )

    def extract_text(row: dict) -> str:
        branch_wrappers = {
            branch["host"]: branch["wrapper"] for branch in row.get("branches") or ()
        }
        wrapper = load_wrapper(row["wrapper"])
        return main_text(
            row["html"],
            wrapper,
            lambda path: load_wrapper(branch_wrappers.get(row["host"] + path)),
        )

    return {"text": list(map(extract_text, _iter_rows(chunk)))}


def _iter_rows(chunk: pa.RecordBatch) -> Iterator[dict]:
    """Convert rows one at a time to limit memory use, since every row includes its wrapper."""
    return (chunk.slice(row, 1).to_pylist()[0] for row in range(chunk.num_rows))
