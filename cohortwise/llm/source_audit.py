"""How far the word use of each source departs from the other sources of its language.

For two sources with term shares p and q, in whole billionths, a term's divergence is
floor((p - q)² / q).  Sums over all terms are built row by row, as in a sparse matrix product: the terms
are dealt into blocks, and within a block each source runs through the postings of its own terms and
adds to one dense row with a place for every other source.  Only these rows leave a task, never a pair of
postings.  A source that lacks a term still has a small share of it, so a row starts from what two
sources without the term would give, and every posting corrects that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.tables import WorkTables, runs, schema_of
from cohortwise.llm.words import text_blocks

#: Everything that isn't part of a term: ASCII but for letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Postings in a block of terms, about, and bytes of text counted at a time.
POSTINGS, BYTES = 500_000, 16_000_000


def _share(count: str, total: str, scale: int) -> Column:
    """1 + floor(scale * (count + 1) / (total + terms)), in whole numbers of any size."""
    return F.expr(f"1 + (cast({count} + 1 as decimal(20,0)) * {scale}) div cast({total} + terms as decimal(20,0))")


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents, in part sums, from (lang, source, text).

    Each source also has the empty term, with no occurrences, so that one without terms is seen too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(2), BYTES):
                # A line feed at the end makes every text give an empty term.
                lowered = pc.ascii_lower(pa.array([t + b"\n" for t in texts], pa.binary()).cast(pa.string()))
                words = pc.split_pattern_regex(lowered, BETWEEN_TERMS)
                terms = words.flatten().dictionary_encode()
                owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
                group = pa.table(batch.slice(first, len(texts)).columns[:2], names=["lang", "source"])
                numbered = group.append_column("row", pa.array(np.arange(len(texts)))).group_by(["lang", "source"]).aggregate([("row", "list")])
                number = np.empty(len(texts), np.int64)
                number[numbered["row_list"].combine_chunks().flatten().to_numpy()] = np.repeat(np.arange(len(numbered)), pc.list_value_length(numbered["row_list"]).to_numpy())
                size = len(terms.dictionary)
                held, times = np.unique(owner * size + terms.indices.to_numpy(), return_counts=True)
                keys, place = np.unique(number[held // size] * size + held % size, return_inverse=True)
                found = terms.dictionary.take(pa.array(keys % size))
                n, in_docs = np.bincount(place, times).astype(np.int64), np.bincount(place)
                n[pc.equal(found, "").to_numpy(zero_copy_only=False)] = 0
                of = numbered.select(["lang", "source"]).take(pa.array(keys // size)).combine_chunks()
                yield pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in of.columns), found, pa.array(n), pa.array(in_docs)], names=["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, schema_of([], "lang string, source string, term string, n long, docs long"))


def _rows(unseen: np.ndarray, term: np.ndarray, source: np.ndarray, share: np.ndarray) -> Iterator[np.ndarray]:
    """For each source of a language, its summed divergence from every source over a block of terms.

    ``unseen`` is each source's share of a term it lacks.  Postings (term, source, share) are sorted by
    term, and terms are numbered from 0.
    """
    terms = int(term[-1]) + 1 if len(term) else 0
    first = np.searchsorted(term, np.arange(terms + 1))
    by_source = np.argsort(source, kind="stable")
    own_first = np.searchsorted(source[by_source], np.arange(len(unseen) + 1))
    # Shares repeat within a source, since many terms occur equally often there.
    alike, times = np.unique(np.column_stack([source, share]), axis=0, return_counts=True)
    peer, peer_share = alike[:, 0], alike[:, 1]
    for g, absent in enumerate(unseen):
        neither = divergence(absent, unseen)
        row = terms * neither
        np.add.at(row, peer, times * (divergence(absent, peer_share) - neither[peer]))
        mine = slice(*np.searchsorted(peer, [g, g + 1]))
        row += (times[mine, None] * (divergence(peer_share[mine, None], unseen) - neither)).sum(0)
        own = by_source[own_first[g] : own_first[g + 1]]
        lengths = first[term[own] + 1] - first[term[own]]
        there = np.repeat(first[term[own]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        p, h, q = np.repeat(share[own], lengths), source[there], share[there]
        np.add.at(row, h, divergence(p, q) - divergence(p, unseen[h]) - divergence(absent, q) + neither[h])
        yield row


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, scale: int = 10**9, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Divergence of every source from its peers, and the terms that set it apart from its language.

    Terms are runs of letters and non-ASCII characters with A-Z lower-cased.  A language keeps the terms
    that at least ``min_docs`` of its documents hold.  With ``total`` occurrences of ``terms`` kept
    terms, a term found ``count`` times has the share 1 + floor(scale * (count + 1) / (total + terms)).

    Returns ``lang, source, part, item, value, rank``.  In part ``pair``, ``item`` is every other source
    of the language and ``value`` the divergence from it over all kept terms.  In part ``term``, it is a
    term that the source uses more than its language does, of which the first ``top_terms`` are listed.
    Ranks are by falling value, then by item.

    A null text, language or source counts as empty.  Repeated rows are documents of their own.  Sources
    without kept terms take part; a source alone in its language has no pairs.  A task holds one block
    of postings and a row with a place for each source of a language.
    """
    work = WorkTables(docs.sparkSession, "source-audit")
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)])
    found = _term_counts(texts).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    found = found.withColumns({"in_docs": F.sum("docs").over(term), "lang_n": F.sum("n").over(term), "nth": F.row_number().over(term.orderBy("source"))})
    found = work.save(found.where((F.col("term") == "") | (F.col("in_docs") >= min_docs)).select("lang", "source", "term", "n", "lang_n", "nth"), "postings")

    postings = found.where("term <> ''")
    kept = F.col("term") != ""
    groups = found.groupBy("lang", "source").agg(F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).alias("total"), F.count_if(kept).alias("held"), F.count_if(kept & (F.col("nth") == 1)).alias("new"))
    lang = Window.partitionBy("lang")
    groups = groups.select("lang", "source", "total", F.sum("new").over(lang).alias("terms"), F.sum("total").over(lang).alias("lang_total"), F.sum("held").over(lang).alias("held"), (F.row_number().over(lang.orderBy("source")) - 1).alias("place"))
    groups = work.save(groups, "groups")
    postings = postings.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", scale))

    blocks = F.ceil(F.greatest(F.col("held"), F.lit(1)) / POSTINGS)
    unseen = groups.withColumn("n", F.lit(0)).select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), F.lit("").alias("term"), "place", F.when(F.col("terms") > 0, _share("n", "total", scale)).otherwise(1).alias("share"))
    dealt = unseen.union(postings.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "term", "place", "share"))
    dealt = dealt.repartition("lang", "block").sortWithinPartitions("lang", "block", "term", "place")

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            sources = pc.count_distinct(table["place"].filter(pc.equal(table["term"], ""))).as_py()
            names, place, share = table["term"].combine_chunks(), table["place"].to_numpy(), table["share"].to_numpy()
            number = np.concatenate([[0], np.cumsum(pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False))])
            for g, row in enumerate(_rows(share[:sources], number[sources:] - 1, place[sources:], share[sources:])):
                yield pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([g]), pa.array([row])], names=["lang", "place", "values"])

        key, held = None, []
        for found, part in runs(batches, 2):
            if held and found != key:
                yield from finish()
                held = []
            key = found
            held.append(part)
        if held:
            yield from finish()

    sums = dealt.mapInArrow(accumulate, schema_of([], "lang string, place long, values array<long>"))
    sums = sums.select("lang", "place", F.posexplode("values").alias("peer", "value")).where("place <> peer").groupBy("lang", "place", "peer").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "source", "place")
    pairs = sums.join(names, ["lang", "place"]).join(names.select("lang", F.col("source").alias("item"), F.col("place").alias("peer")), ["lang", "peer"])

    q = _share("lang_n", "lang_total", scale)
    terms = postings.withColumn("q", q).where("share > q").select("lang", "source", F.col("term").alias("item"), F.expr("(share - q) * (share - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank")),
        terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank")).where(F.col("rank") <= top_terms),
    ]
    return parts[0].union(parts[1])
