"""Find benchmark passages inside training documents with a multi-pattern search.

Every run of ``window`` consecutive words of a benchmark item is a test string;
an item with fewer words is one test string. Documents are searched the way
Wu and Manber search a file for many patterns, with words as the alphabet:

* a shift table says, for the last few words under the search window, how far
  the window may move because no test string can end any earlier;
* where it says zero, the test strings that end in exactly these words are
  looked up and compared directly.

Most positions of a clean document are skipped, and nothing is approximate.

The test strings travel to the executors, in passes of at most
``words_per_pass`` benchmark words, so the memory a task needs has a fixed
bound however large the benchmark is. One pass serves some 10,000 items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import texts, words
from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

WINDOW = 10
WORDS_PER_PASS = 1_000_000
_BLOCK = 3  # words looked up in the shift table

_FOUND = "struct<n_words:bigint,runs:array<struct<first:int,last:int>>,items:array<string>>"
_ARROW = pa.struct([("n_words", pa.int64()),
                    ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


class TestStrings:
    """Test strings of one length with their shift table and suffix buckets."""

    __test__ = False

    def __init__(self, strings: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(_BLOCK, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], set[str]]]] = defaultdict(list)
        for string, items in strings.items():
            for end in range(self.block, length + 1):
                key = string[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.furthest), length - end)
            self.ending[string[length - self.block:]].append((string, items))

    def occurrences(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Each occurrence's last word position and the items that hold the string."""
        at, shift, furthest, back = self.length - 1, self.shift, self.furthest, self.block - 1
        while at < len(text):
            key = tuple(text[at - back:at + 1])
            step = shift.get(key, furthest)
            if not step:
                here = tuple(text[at - self.length + 1:at + 1])
                for string, items in self.ending[key]:
                    if string == here:
                        yield at, items
                step = 1
            at += step


def test_strings(items: list[tuple[str | None, list[bytes]]], window: int) -> list[TestStrings]:
    """Search tables over the items' windows, one for each length of test string."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        length = min(window, len(text))
        for k in range(len(text) - length + 1 if text else 0):
            by_length[length][tuple(text[k:k + length])] |= {item} - {None}
    return [TestStrings(dict(strings), length) for length, strings in sorted(by_length.items())]


def search(text: list[bytes], tables: list[TestStrings],
           runs: list[tuple[int, int]] = (), items: set[str] = frozenset()) -> tuple[list[tuple[int, int]], set[str]]:
    """Word runs covered by test strings (merged, with those given) and the items found."""
    found, items = list(runs), set(items)
    for table in tables:
        for last, holders in table.occurrences(text):
            found.append((last - table.length + 1, last))
            items |= holders
    merged: list[tuple[int, int]] = []
    for first, last in sorted(found):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged, items


def _searcher(tables: Broadcast):
    def searched(column: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, known in zip(texts(column), before):
            known = known.as_py() or {"runs": [], "items": []}
            tokens = words(text)
            runs, items = search(tokens, tables.value, [(r["first"], r["last"]) for r in known["runs"]],
                                 known["items"])
            rows.append({"n_words": len(tokens), "runs": [{"first": a, "last": b} for a, b in runs],
                         "items": sorted(items)})
        return pa.array(rows, _ARROW)
    return searched


def _passes(benchmark: DataFrame, item_col: str, text_col: str,
            words_per_pass: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark's items in lists of at most so many words (or one item)."""
    batch, held = [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        tokens = words((text or "").encode())
        if batch and held + len(tokens) > words_per_pass:
            yield batch
            batch, held = [], 0
        batch.append((item, tokens))
        held += len(tokens)
    yield batch


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", window: int = WINDOW,
                        words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """``docs`` as column ``row`` (a struct of all its columns) and ``found``: word count, hit runs, item ids.

    ``found.runs`` are the word positions inside any occurrence of a test
    string, merged and in order; ``found.items`` are the ids of the items whose
    strings occur, sorted as strings. Null and empty texts have no words and no
    hits; an item without words has no test string; the strings of an item with
    a null id hit words but name no item. Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    result = docs.select(F.struct("*").alias("row"), F.lit(None).cast(_FOUND).alias("found"))
    for count, items in enumerate(_passes(benchmark, item_col, item_text_col, words_per_pass)):
        searched = F.arrow_udf(_searcher(spark.sparkContext.broadcast(test_strings(items, window))), _FOUND).asNondeterministic()
        if count:  # ends the pass before, so that its test strings can go
            checkpoint_root(spark)
            result = result.checkpoint()
        result = result.select("row", searched(F.col("row")[text_col], "found").alias("found"))
    return result


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    found = find_benchmark_text(docs, benchmark, **options)
    return found.where(F.size("found.items") + F.size("found.runs") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and of which items."""
    found = find_benchmark_text(read_table(spark, root, "documents").select("doc_id", "text"),
                                read_table(spark, root, "benchmark"))
    hit = F.aggregate("found.runs", F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"] + 1)
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("found.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.runs") > 0).alias("contaminated"))
