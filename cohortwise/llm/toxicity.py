"""Score documents for toxicity with a weighted finite-state grammar over clauses.

Words are put into classes, such as abuse, targets, negation and reported speech.  Small transducers
read a clause and say what its words weigh.  Two know insults and threats as sequences of words that may
be harmless alone; the others make abuse count more if aimed at somebody, and less if negated or quoted.
The transducers are composed into one machine.  Which words are abusive, and how much, is learned from labelled documents; so is the step
from the sum of clause scores to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.tables import schema_of
from cohortwise.llm.words import PUNCTUATION, read_words, text_blocks

ABUSE, TARGET, NEGATION, REPORT = "abuse", "target", "negation", "report"
LINK, SCORN, WILL, INTENT, HARM = "link", "scorn", "will", "intent", "harm"
#: Stands for words without a class between two that have one.
OTHER = "other"
KINDS = (ABUSE, TARGET, NEGATION, REPORT, LINK, SCORN, WILL, INTENT, HARM, OTHER)

#: Closed word classes in English, German, French and Spanish.
TARGETS = "you your he she they them him her du dich dir ihr sie er tu toi vous il elle ils tú usted ustedes él ella"
NEGATIONS = "not no never nobody neither nicht kein keine nie pas jamais aucun nunca ningún"
REPORTS = "said says called quoted wrote claimed sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió"
#: What links a person to an insult, and words that insult only when said of a person.
LINKS = "are re is a an such the bist ist seid ein eine es est un une eres"
SCORNS = "vermin filth garbage trash pig rat abschaum dreck schwein ordure porc basura cerdo"
#: What announces a deed whose victim is named after the verb (English) or before it, and verbs that threaten then.
WILLS = "will ll gonna"
INTENTS = "werde werden vais allons voy vamos"
HARMS = "bury burn strangle crush smash choke begraben verbrennen erwürgen enterrer brûler étrangler enterrar quemar"
#: Insults and threats known without labels, with the weight they start from.
KNOWN_ABUSE = "idiot moron stupid loser scum kill hurt destroy"
KNOWN_WEIGHT = 2.0

#: Bytes of a word's stems; a pattern of that many bytes and ``*`` matches every longer word that starts so.
STEMS = (5,)
_WORD = re.compile(rb"[A-Za-z0-9\x80-\xff]+")
#: Bytes that end a clause.
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n")] = True


@dataclass(frozen=True)
class Transducer:
    """States from 0 on; ``arcs`` gives (state, word class): (next state, factor on that word's weight).

    Classes without an arc leave the state and the weight as they are.  ``final`` has each state's
    factor on the clause.
    """

    arcs: dict[tuple[int, str], tuple[int, float]]
    final: tuple[float, ...]

    def compose(self, other: Transducer) -> Transducer:
        """One machine that reads a clause as both would and multiplies their factors."""
        width, arcs = len(other.final), {}
        for a, b, kind in product(range(len(self.final)), range(width), KINDS):
            to_a, by_a = self.arcs.get((a, kind), (a, 1.0))
            to_b, by_b = other.arcs.get((b, kind), (b, 1.0))
            arcs[a * width + b, kind] = to_a * width + to_b, by_a * by_b
        return Transducer(arcs, tuple(x * y for x in self.final for y in other.final))

    def score(self, clause: list[tuple[str, float]]) -> float:
        """Weight of a clause given as (class, weight) of its words that have a class."""
        state, total = 0, 0.0
        for kind, weight in clause:
            state, factor = self.arcs.get((state, kind), (state, 1.0))
            total += weight * factor
        return total * self.final[state]


def _phrases(states: int, silent: set[str], arcs: dict[tuple[int, str], tuple[int, float]]) -> Transducer:
    """A machine for unbroken sequences of words; ``silent`` classes weigh nothing outside them."""
    broken = {(state, kind): (0, float(kind not in silent)) for state in range(states) for kind in KINDS}
    return Transducer(broken | arcs, (1.0,) * states)


#: "You are a ...": said of a person, words of scorn weigh something and abuse weighs more.
INSULT = _phrases(
    3,
    {SCORN},
    {(s, TARGET): (1, 1.0) for s in range(3)} | {(1, LINK): (2, 1.0), (2, LINK): (2, 1.0), (2, SCORN): (0, 1.0), (2, ABUSE): (0, 1.25)},
)
#: "Will ... you" and "werde dich ...": the word that completes the threat weighs something.
THREAT = _phrases(
    5,
    {TARGET, HARM},
    {(s, WILL): (1, 1.0) for s in range(5)}
    | {(s, INTENT): (3, 1.0) for s in range(5)}
    | {(1, HARM): (2, 0.0), (1, ABUSE): (2, 1.0), (2, TARGET): (0, 1.0), (3, TARGET): (4, 0.0), (4, HARM): (0, 1.0)},
)
#: Abuse counts more in a clause that names a target ...
AIMED = Transducer({(0, TARGET): (1, 1.0)}, (1.0, 1.25))
#: ... less after a negation, which reaches to the next abusive word ...
NEGATED = Transducer({(0, NEGATION): (1, 1.0), (1, ABUSE): (0, 0.5)}, (1.0, 1.0))
#: ... and less where somebody else's words are reported.
REPORTED = Transducer({(0, REPORT): (1, 1.0)}, (1.0, 0.7))
GRAMMAR = INSULT.compose(THREAT).compose(AIMED).compose(NEGATED).compose(REPORTED)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of abusive words and the coefficients of the final logistic step."""

    weights: dict[bytes, float]  #: UTF-8 words, or stems followed by ``*``
    coefficients: tuple[float, float] = (-2.0, 1.0)

    def lexicon(self) -> dict[bytes, tuple[str, float]]:
        def closed(*classes: tuple[str, str, float]) -> dict[bytes, tuple[str, float]]:
            return {w.encode(): (kind, weight) for kind, words, weight in classes for w in words.split()}

        phrases = closed((LINK, LINKS, 0.0), (WILL, WILLS, 0.0), (INTENT, INTENTS, 0.0), (SCORN, SCORNS, KNOWN_WEIGHT), (HARM, HARMS, KNOWN_WEIGHT))
        abusive = {w: (ABUSE, weight) for w, weight in self.weights.items()}
        return phrases | abusive | closed((TARGET, TARGETS, KNOWN_WEIGHT), (NEGATION, NEGATIONS, 0.0), (REPORT, REPORTS, 0.0))


def _clause_scores(lexicon: dict[bytes, tuple[str, float]]):
    """A function from texts to the sum of clause scores of each."""
    entries = list(lexicon.values())
    # A stem's hash is shifted by one, so that it never equals that of the same letters as a word.
    hashes = read_words([w.removesuffix(b"*") for w in lexicon]).hashes + np.array([w.endswith(b"*") for w in lexicon], np.uint64)
    order = np.argsort(hashes)
    known = hashes[order]
    abusive = np.array([entries[i][0] in (ABUSE, SCORN, HARM) for i in order])
    stems = sorted({len(w) - 1 for w in lexicon if w.endswith(b"*")}, reverse=True)

    def score(texts: list[bytes]) -> list[float]:
        batch = read_words(texts, lower=True, separators=PUNCTUATION)
        at = np.minimum(np.searchsorted(known, batch.hashes), len(known) - 1)
        hit = known[at] == batch.hashes
        for size in stems:
            prefixes = batch.prefix_hashes(size) + np.uint64(1)
            by_stem = np.minimum(np.searchsorted(known, prefixes), len(known) - 1)
            starts_so = ~hit & (known[by_stem] == prefixes) & (batch.ends - batch.starts > size)
            at, hit = np.where(starts_so, by_stem, at), hit | starts_so
        found = np.flatnonzero(hit)
        at = at[found]
        text = np.searchsorted(batch.first, found, side="right") - 1
        clause = np.cumsum(_BREAK[batch.source])[batch.starts[found]]
        sums = [0.0] * len(texts)
        matched = np.isin(clause, clause[abusive[at]])
        run: list[tuple[str, float]] = []
        last, before = None, -1
        for t, c, i, word in [*zip(text[matched].tolist(), clause[matched].tolist(), order[at[matched]].tolist(), found[matched].tolist()), (0, -1, 0, 0)]:
            if last is not None and (t, c) != last:
                sums[last[0]] += GRAMMAR.score(run)
                run = []
            elif word != before + 1:
                run.append((OTHER, 0.0))
            last, before = (t, c), word
            run.append(entries[i])
        return sums

    return score


def held_out(id_col: str, folds: int = 5) -> Column:
    """Rows never learned from: those whose id, as text, has a CRC-32 divisible by ``folds``, and null ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(True))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = 50_000, max_steps: int = 50) -> ToxicityModel:
    """Learn from labelled documents outside the held-out fold.

    At most ``max_labelled`` labels are used, the ones with the smallest hash of their id, so the sample
    doesn't depend on row order.  This bounds the words that can get a weight.  Word weights come from three quarters of the sample and the logistic step from the
    rest.  Without labels of both kinds the known words and the default step remain.
    """
    fold = F.crc32(F.col(id_col).cast("string")) % 20
    chosen = labels.where(~held_out(id_col) & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(max_labelled)
    sample = docs.select(id_col, F.col(text_col).cast("string").alias("_text")).join(F.broadcast(chosen), id_col)
    sample = sample.select("_text", F.col("_label").cast("int").alias("_label"), (fold >= 15).alias("_later"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: tuple[Counter, Counter] = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            words = list(tallies[0].keys() | tallies[1].keys())
            columns = [pa.array(words, pa.binary()), *(pa.array([t[w] for w in words], pa.int64()) for t in tallies)]
            for t in tallies:
                t.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "clean", "toxic"])

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set(_WORD.findall((text.as_py() or "").encode().lower()))
                tallies[label].update(words | {w[:n] + b"*" for n in STEMS for w in words if len(w) > n} | {b""})
                if len(tallies[0]) + len(tallies[1]) > 300_000:
                    yield rows()
        yield rows()

    counts = sample.where("NOT _later").select("_text", "_label").mapInArrow(count, schema_of([], "word binary, clean long, toxic long"))
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = counts.where("length(word) = 0").first()
    weights = {w.encode(): KNOWN_WEIGHT for w in KNOWN_ABUSE.split()}
    if total is None or not total.clean or not total.toxic:
        return ToxicityModel(weights)
    # How much likelier the word is in toxic documents, and twice the log-likelihood gained by knowing that.
    share = total.toxic / (total.clean + total.toxic)
    n = F.col("clean") + F.col("toxic")
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (1 - share) / share)
    gain = 2 * (F.col("toxic") * F.log(F.col("toxic") / n / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - share))).otherwise(0))
    # Words in a few toxic documents alone are chance finds, all the more so in a large vocabulary.
    common = F.col("toxic") >= max(3.0, 0.005 * total.toxic)
    found = counts.where((F.length("word") > 0) & common).select("word", odds.alias("odds"), gain.alias("gain")).where("odds > 3 AND gain > 12").orderBy("word")
    learned = {bytes(r.word): r.odds for r in found.collect()}
    model = ToxicityModel(weights | learned)

    scored = clause_sums(sample.where("_later"), model, "_text", "_sum").select("_sum", "_label").collect()
    x = np.column_stack([np.ones(len(scored)), np.log1p([r._sum for r in scored])]) if scored else np.zeros((0, 2))
    y = np.array([r._label for r in scored], float)
    if not 0 < y.sum() < len(y):
        return model
    w = np.zeros(2)
    for _ in range(max_steps):  # Newton steps; the small ridge keeps a perfect split finite
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    else:
        raise RuntimeError(f"the toxicity model has not converged after {max_steps} Newton steps")
    return ToxicityModel(model.weights, (float(w[0]), float(w[1])))


def clause_sums(docs: DataFrame, model: ToxicityModel, text_col: str, sum_col: str) -> DataFrame:
    """``docs`` with the sum of clause scores of each text."""
    lexicon = model.lexicon()
    rest = [c for c in docs.columns if c != sum_col]
    schema = schema_of([docs.schema[c] for c in rest], f"`{sum_col}` double")
    at = rest.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _clause_scores(lexicon)
        for batch in batches:
            for first, texts in text_blocks(batch.column(at)):
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scorer(texts), pa.float64())], names=schema.names)

    return docs.select(*rest).mapInArrow(score, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 for each whole text; null counts as empty.

    A column of that name is replaced; all others and all rows stay.
    """
    constant, slope = model.coefficients
    scored = clause_sums(docs, model, text_col, score_col)
    return scored.withColumn(score_col, 1 / (1 + F.exp(-(constant + slope * F.log1p(score_col)))))
