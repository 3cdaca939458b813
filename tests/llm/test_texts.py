"""Text operators against plain Python versions, on small made-up rows with odd ones among them."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortwise.llm import byte_bpe, html_text, line_dedup, ngram_join, packing, substring_dedup, toxicity
from cohortwise.llm.tables import WorkTables

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, source string, _text_key string"


def made_up_documents():
    """Random words with copies, near copies, shared passages, repeats, nulls and clashing columns."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Élan", "naïve", "中文", "it's"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(70), text(160).split()
    texts = [text(n) for n in (0, 1, 3, 4, 5, 49, 50, 51, 300, 3000)]
    texts += [f"{text(30)}\n{passage}  {text(40)}" for _ in range(6)]
    for changes in (0, 0, 1, 2, 3, 5, 8, 12, 20):
        near = base.copy()
        for i in rng.sample(range(len(near)), changes):
            near[i] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(base).upper(), None, None, " \t\n ", "same " * 120]
    rows = [(i, t, f"s{i % 7}", "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[3], (None, " ".join(base), None, None), (5, text(60), "s1", "y")]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.vocabulary_path(None, "byte_bpe_50k.tiktoken")


def test_token_ids_equal_the_tokenizer_library(ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.vocabulary_from_ranks(ranks), special_tokens={})
    rng = random.Random(1)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", "l", " ", "  ", "\n", "\t", " ", "é", "中", "1", "²", "!", "''", "😀", "́", "<|endoftext|>", "\x00", "word", "Ᲊ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    texts += ["ab" * 20_000, "中文字" * 5000, " " * 9000 + "x"]
    bpe = byte_bpe.load(ranks)
    for text, ids in zip(texts, bpe.encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text[:50])
        assert bpe.decode(ids) == text.encode()


def test_encoder_keeps_little_memory_between_tasks(ranks):
    bpe = byte_bpe.ByteBpe(byte_bpe.vocabulary_from_ranks(ranks))
    bpe.encode_batch([f"w{i} x{i * i}" for i in range(50_000)])
    assert sum(held.nbytes for held in [*vars(bpe).values(), *bpe.held] if isinstance(held, np.ndarray)) < 20e6


def test_steps_hand_long_texts_to_python_in_small_batches(spark):
    def size(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)], "bytes": [batch.nbytes]})

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))
    batches = WorkTables(spark, "batches").save(texts.mapInArrow(size, "n long, bytes long"), "sizes").collect()
    assert sum(r.n for r in batches) == 9000
    assert max(r.bytes for r in batches) < 10e6
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) == before


def test_encoded_table_decodes_to_its_texts(docs, empty, ranks):
    encoded = byte_bpe.encode_texts(docs.withColumn("original", F.col("text")), ranks)
    for row in byte_bpe.decode_ids(encoded, ranks).collect():
        assert bytes(row.decoded) == (row.original or "").encode()
    assert byte_bpe.encode_texts(empty, ranks).count() == 0


def test_packing_places_every_piece_once(docs, rows, empty):
    path = byte_bpe.vocabulary_path(None, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 128 or 128
        cuts = [0, *range(first, len(ids) + 1, 128)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    found = packing.pack_documents(docs, path, capacity=128).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences: dict = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_best_fit_decreasing(seed):
    rng = random.Random(seed)
    counts = Counter(rng.choices(range(1, 51), k=300))
    room = []
    for length in sorted(counts.elements(), reverse=True):
        fits = [i for i, left in enumerate(room) if left >= length]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= length
        else:
            room.append(50 - length)
    plan = packing.best_fit_plan(counts, 50)
    used = Counter()
    for length, first, pieces, each, sequence, offset in plan:
        for i in range(pieces):
            used[sequence + i // each] += length
            assert offset + length * (i % each + 1) <= 50
    assert len(used) == len(room)
    assert max(used.values()) <= 50


def similar_groups(rows):
    """(shingle sets, group of each row, smallest id of each group) by comparing all pairs."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = []
    for doc_id, text, *_ in rows:
        words = WORDS.findall((text or "").translate(lower))
        sets.append((doc_id, {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i : i + 5]) for i in range(len(words) - 4)}))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return sets, group, {g: min((d for (d, _), x in zip(sets, group) if x == g and d is not None), default=None) for g in group}


def test_similar_documents_equal_a_direct_comparison(docs, rows, empty):
    sets, group, smallest = similar_groups(rows)
    expected = Counter((d, len(s), smallest[g] if s else d) for (d, s), g in zip(sets, group))
    found = ngram_join.link_similar_documents(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert ngram_join.link_similar_documents(empty).count() == 0
    kept = ngram_join.keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    wordless = len({(d, t) for d, t, *_ in rows if not WORDS.findall(t or "")})
    assert kept.count() == wordless + len({g for (_, s), g in zip(sets, group) if s})


def test_crowds_around_the_threshold_are_compared_across_leaves(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LEAF", 6)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for doc_id in range(150):
        near = base.copy()
        for i in rng.sample(range(len(near)), rng.choice((1, 2, 2, 3, 3, 3, 4))):
            near[i] = f"x{rng.randrange(10**6)}"
        rows.append((doc_id, " ".join(near)))
    sets, group, smallest = similar_groups(rows)
    assert 20 < len(set(group)) < 149
    found = ngram_join.link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: smallest[g] for (d, _), g in zip(sets, group)}


def test_repeated_passages_equal_a_direct_search(docs, rows, empty):
    texts = [(d, WORDS.findall(t or "")) for d, t, *_ in rows]
    first: dict = {}
    for doc_id, words in texts:
        for i in range(len(words) - 49):
            if doc_id is not None:
                run = tuple(words[i : i + 50])
                first[run] = min(first.get(run, doc_id), doc_id)
    expected = Counter()
    for doc_id, words in texts:
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if doc_id is not None and first[tuple(words[i : i + 50])] < doc_id:
                gone[i : i + 50] = [True] * 50
        expected[doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    found = substring_dedup.remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORDS.findall(r.text or ""))) for r in found) == expected
    assert sum(r.n_removed for r in found) > 300
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_boilerplate_lines_go_and_copied_texts_stay(spark, empty):
    own = "this line is the document's own and long enough to outweigh the notice"
    rows = [(i, f"{own} {i}\n All rights reserved. \n\nend {i}", f"s{i}") for i in range(12)]
    rows += [(100 + i, "a text that many sites copied\nwhole", f"s{i}") for i in range(12)]
    rows += [(200 + i, f"{own} x{i}\nseen on nine sites", f"s{i % 9}") for i in range(30)]
    rows += [(300, None, "s1"), (301, "", None)]
    found = {r.doc_id: r for r in line_dedup.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=10).collect()}
    assert found[3].text == f"{own} 3\n\nend 3"
    assert (found[3].n_lines, found[3].n_removed) == (4, 1)
    assert found[105].text == "a text that many sites copied\nwhole"
    assert found[205].text.endswith("nine sites")
    assert found[300].text is None
    assert found[301].text == ""
    assert line_dedup.remove_spread_lines(empty).count() == 0


def test_short_texts_and_copies_lose_their_boilerplate(spark):
    notice = "All rights reserved, and this notice is longer than the text above it."
    rows = [(i, f"own {i}\n{notice}", f"s{i}") for i in range(12)]
    rows += [(100 + i, f"a text that many sites copied\n{notice}", f"s{i}") for i in range(12)]
    rows += [(200, notice, "s1"), (201, f"quoted: \na text that many sites copied\n{notice}", None)]
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[3] == ("own 3", 1)
    assert found[105] == ("a text that many sites copied", 1)
    assert found[200] == ("", 1)
    assert found[201] == ("quoted: ", 2)


def test_clauses_weigh_target_negation_and_report():
    # The sentences are made up for the test.
    model = toxicity.ToxicityModel({b"idiot": 4.0})
    score = toxicity._clause_scores(model.lexicon())
    plain, aimed, negated, reported, none = score([b"what an idiot", b"you idiot", b"not an idiot", b"'idiot' wrote somebody", b"you said no"])
    assert none == 0 < negated < reported < plain < aimed


def test_insults_and_threats_are_sequences_of_words():
    # The sentences are made up for the test.
    score = toxicity._clause_scores(toxicity.ToxicityModel({b"idiot": 4.0}).lexicon())
    assert min(score([b"I will bury you", "Ich werde dich verbrennen".encode(), b"you are vermin", b"He is such a pig."])) > 0
    harmless = [b"they bury a pig", b"you will not bury him", b"we will, bury you", b"you are not vermin", b"you are near the pig", b"will you burn a candle"]
    assert score(harmless) == [0.0] * len(harmless)
    said_of, beside = score([b"you are an idiot", b"you saw an idiot"])
    assert said_of > beside > 0


def test_toxicity_is_learned_for_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).where(toxicity.held_out("doc_id")).join(labels, "doc_id")
    tally = Counter((r.toxic, r.score >= 0.5) for r in scored.select("toxic", "score").collect())
    assert tally[1, True] >= 0.85 * (tally[1, True] + tally[1, False])
    assert tally[0, False] >= 0.99 * (tally[0, True] + tally[0, False])


def test_main_text_follows_the_host(spark):
    article = "<article>" + "<h1>A &amp; B</h1><p>First\n para<p>Second <b>bold</b>" * 3 + "</article>"
    page = "<html><head><title>t</title></head><body><nav><a>Menu</a></nav>{}<div class='comments'><p>Reader</p></div><footer>end</footer></body></html>"
    short = "<article><p>Short</article><section><p>" + "A long notice outside the article. " * 5 + "</section>"
    rows = [(i, f"https://Example.com/{i}", page.format(article)) for i in range(3)]
    rows += [(9, "https://example.com/9", page.format(short)), (10, None, None), (11, "x", "no markup  at all"), (12, "x", "<div><script>var a='</p>'</script>")]
    found = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "\n".join(["A & B", "First para", "Second bold"] * 3)
    assert found[9] == "Short"
    assert (found[10], found[11], found[12]) == ("", "no markup at all", "")


LONG = "A sentence of the article. " * 24


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><h1>Head</h1><p>Intro</p><div class='body'><p>{0}</div></article>", "Head\nIntro\n{0}"),
        ("<article><div class='a'>{0}</div><div class='b'>Part two</div></article><p>Outside", "{0}\nPart two"),
        ("<main><h1>Head</h1><article><p>{0}</article></main><div>Outside</div>", "Head\n{0}"),
        ("<div>Site</div><div class='content'><h1>Head</h1><div class='body'><p>{0}</div></div>", "Head\n{0}"),
        ("<article class='a'>{0}</article><article class='b'>Another article, long enough to be running text</article>", "{0}\nAnother article, long enough to be running text"),
    ],
)
def test_main_text_is_the_whole_article(page, text):
    containers = html_text.parse(f"<html><body>{page.format(LONG)}</body></html>")
    assert html_text.text_along(containers, html_text.best_path(containers)) == text.format(LONG.strip())


@pytest.mark.parametrize(
    "page, text",
    [
        ("<body class='has-sidebar'><article><p>{0}</article>", "{0}"),
        ("<body class='sidebar'><main class='comments no-comments'><p>{0}</main>", "{0}"),
        ("<body><div class='with-header'><article class='notice'><p>{0}</article></div>", "{0}"),
        ("<body><article><p>{0}<div class='post no-ads'>More</div><div class='comments-list'>Reader</div><div id='page-footer'>End</div></article>", "{0}\nMore"),
        ("<body><article><p>{0}<article class='comment'>Reader</article></article>", "{0}"),
    ],
)
def test_layout_classes_keep_the_article(page, text):
    containers = html_text.parse(page.format(LONG))
    assert html_text.text_along(containers, html_text.best_path(containers)) == text.format(LONG.strip())


def test_needed_common_shingles_hold_for_all_small_sets(spark):
    """Every pair of differing sets that links shares as many leading elements as its sizes promise."""
    rng, percent = np.random.default_rng(5), 80
    rows = []
    for a in range(4, 60):
        for _ in range(20):
            own = rng.permutation(200)[:a]
            gone = rng.integers(0, a // 5 + 1)
            other = np.union1d(own[gone:], 200 + rng.integers(0, 60, rng.integers(0, a // 5 + 1)))
            order = rng.permutation(260)
            x, y = (np.sort(order[s]) for s in (own, other))
            common = len(np.intersect1d(x, y))
            if len(np.union1d(x, y)) > common and 100 * common >= percent * len(np.union1d(x, y)):
                lead = [s[: len(s) - (percent * len(s) + 99) // 100 + ngram_join.least_common(percent)] for s in (x, y)]
                rows.append((len(x), len(y), len(np.intersect1d(*lead))))
    assert len(rows) > 100
    needed = ngram_join.common_needed(F.col("a"), F.col("b"), percent)
    short = spark.createDataFrame(rows, "a long, b long, found long").where(F.col("found") < needed)
    assert short.count() == 0


@pytest.mark.parametrize(
    "page,text",
    [
        ("<article><p class=it's>First part isn't lost.</p><p>Nor \"is\" this.</p></article>", "First part isn't lost.\nNor \"is\" this."),
        ("<article><p title=\"a > b\" class='x'>Only the text.</p></article>", "Only the text."),
        ("<article><p title = 'never closed>Still read.</p></article>", "Still read."),
        (f"<body><div>Home About Contact</div><div><h1>Head</h1><p>{LONG.strip()}</p></div><div>Imprint</div></body>", f"Head\n{LONG.strip()}"),
        ("<" + "a" * 200_000, "<" + "a" * 200_000),
    ],
)
def test_stray_quotes_and_menus_without_a_class(page, text):
    containers = html_text.parse(page)
    assert html_text.text_along(containers, html_text.best_path(containers)) == text


def test_added_tokens_are_encoded_as_the_tokenizers_library_does():
    path = byte_bpe.vocabulary_path(None, "byte_bpe_50k.json")
    texts = ["", "<|endoftext|>", "one <|endoftext|> two<|endoftext|><|endoftext|>\n three", "plain text", "<|endoftext", " <|endoftext|>"]
    found = packing.encode_with_added(byte_bpe.load(path).encode_batch, texts, packing.added_tokens(path))
    library = Tokenizer.from_file(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_toxicity_reports_an_unfinished_fit(spark):
    # Made-up rows: every fourth text insults someone.
    rows = [(i, f"you are a stupid idiot number {i % 7}" if i % 4 == 0 else f"a quiet day by the sea, page {i % 7}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    toxicity.learn(docs.drop("toxic"), docs.drop("text"))
    with pytest.raises(RuntimeError, match="not converged after 1"):
        toxicity.learn(docs.drop("toxic"), docs.drop("text"), max_steps=1)


def test_texts_looked_up_without_a_shuffle_of_all(spark):
    texts = spark.range(20_000).select("id", F.xxhash64("id").alias("text_key"), F.col("id").cast("string").alias("text"))
    wanted = texts.where("id % 100 = 7")
    kept = {r["id"] for r in ngram_join._likely_wanted(texts, wanted).collect()}
    assert {r["id"] for r in wanted.collect()} <= kept and len(kept) < 1_500
    assert ngram_join._likely_wanted(texts, wanted.limit(0)).isEmpty()
