"""Corpus operators against brute force, SQL, round trips and held-out labels, odd rows included."""

import os
import re
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from kpiwatch.llm import exact_dedup, jobs, quality, simhash
from kpiwatch.llm.bpe import Codec, decode_ids, encode_texts, read_spec
from kpiwatch.llm.exact_dedup import EXACT_COPIES_SQL, PatriciaTrie, drop_exact_copies
from kpiwatch.llm.html_text import extract_main_text, main_text
from kpiwatch.llm.language import detect_language, train_language_model
from kpiwatch.llm.mixing import mix_plan, mix_sources
from kpiwatch.llm.quality import train_quality_model
from kpiwatch.llm.sharding import assign_shards, balanced_tree, grown, number_slots
from kpiwatch.llm.top_k import NEAREST_VECTORS_SQL, top_k
from kpiwatch.llm.toxicity import Words
from tests.conftest import sf_dir

DOCS = "doc_id long, text string, source string, score int"
# Made up for the tests: nulls, empty and repeated texts, a long text, a clashing column name.
ODD = [(1, "a b c d", "s", 1), (2, "a b c d", None, None), (3, None, "s", 3), (4, "", "t", 4),
       (5, "A b  c d", "s", 5), (6, "word " * 30_000, "t", 6), (7, "a b c e", None, 7),
       (None, "a b c d", "s", 8), (8, "É ß", "é", 9)]


def sql_rows(query, folder, *tables):
    con = duckdb.connect()
    for table in tables:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf_dir(folder)}/{table}.parquet'")
    return sorted(con.execute(query).fetchall())


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).withColumn("shard", F.lit("old"))
    tree = balanced_tree(16)
    both = assign_shards(assign_shards(rows, "id", tree), "id", grown(tree), ("r", "k", "later"))
    found = np.array(both.select("shard", "later").collect())
    moved = found[:, 0] != found[:, 1]
    assert (found[moved, 1] == 16).all() and 900 < moved.sum() < 1450
    assert np.bincount(found[:, 0]).min() > 1050


def test_slots_have_no_gaps_with_repeated_and_null_keys(spark):
    rows = spark.createDataFrame([(i % 50 or None, i) for i in range(400)], "k long, v long")
    placed = number_slots(assign_shards(rows, "k", balanced_tree(3)), "k").collect()
    for shard in range(3):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_trie_owns_each_string_once():
    words = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab", b"abcd", b"", b"abc"]
    trie, first = PatriciaTrie(), {}
    for i, word in enumerate(words):
        assert trie.insert(word, [i]) == [first.setdefault(word, i)]


@pytest.mark.parametrize("most, labels", [(1 << 24, [b"ab"]), (1, [b"abd"])])
def test_a_trie_holds_a_range_of_texts(monkeypatch, most, labels):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", most)
    owners = exact_dedup._Owners()
    rows = {"length": [3] * 4, "hash": [1, 1, 2, 2], "bytes": [b"abc", b"abc", b"abd", b"abd"], "id": [1, 2, 3, 4]}
    assert owners.of(pa.RecordBatch.from_pydict(rows)) == ([1, 1, 3, 3], [True, False, True, False])
    assert [b.label for b in owners.trie.branches.values()] == labels


def test_exact_copies_equal_sql(spark):
    got = jobs.exact_copies(spark, sf_dir("sf0.01")).collect()
    assert sorted(map(tuple, got)) == sql_rows(EXACT_COPIES_SQL, "sf0.01", "documents")


def test_exact_copies_of_odd_rows(spark):
    kept = drop_exact_copies(spark.createDataFrame(ODD, DOCS), keep="largest")
    assert kept.columns == ["doc_id", "text", "source", "score"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7, 8]
    assert drop_exact_copies(spark.createDataFrame([], DOCS)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(p.encode(), seed=42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_of_odd_rows(spark):
    rows = simhash.near_duplicates(spark.createDataFrame(ODD, DOCS)).collect()
    texts = {r[0]: r[1] for r in ODD}
    assert all(r.fingerprint == f"{plain_fingerprint(texts[r.doc_id]):016x}" for r in rows)
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[2] == groups[5] == groups[None] == 1 and groups[4] == 3 and groups[7] == 7
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("pairs_at_once", [1 << 22, 1 << 10])
def test_tree_search_finds_the_groups_of_all_pairs(monkeypatch, pairs_at_once):
    monkeypatch.setattr(simhash, "LEAF_PAIRS", pairs_at_once)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 400, dtype=np.uint64)
    near = simhash.flips(2)[rng.integers(0, 2080, 300)]
    points = np.unique(np.concatenate((base, base[:300] ^ near, base[0] ^ near)))
    close = np.bitwise_count(points[:, None] ^ points) <= 2
    expected = np.arange(len(points))
    while not np.array_equal(expected, new := np.array([expected[row].min() for row in close])):
        expected = new
    assert np.array_equal(simhash.link_close(points, 2), expected)
    tree, _ = simhash.grow_tree(points, 8, 2)
    rows, shards, home = simhash.route(tree, points, 2)
    meet = [set(shards[rows == i]) for i in range(len(points))]
    assert home.sum() == len(points) and all(meet[a] & meet[b] for a, b in zip(*np.nonzero(close)))


def test_fingerprints_visit_few_shards():
    assert [simhash.shard_count(n) for n in (0, 1, 16_385, 240_000, 17_000_000)] == [0, 1, 2, 15, 17]
    points = np.random.default_rng(2).integers(0, 2 ** 63, 50_000, dtype=np.uint64)
    tree, _ = simhash.grow_tree(points, simhash.shard_count(17_000_000), 2)
    assert len(simhash.route(tree, points, 2)[0]) < 3 * len(points)


def test_components_of_long_chains(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(
        spark.createDataFrame([(1000, 2000), (3000, 2000)], "a long, b long"))
    roots = {r.node: r.root for r in simhash.connected(links).collect()}
    assert all(roots[i] == 0 for i in range(1, 301)) and roots[2000] == roots[3000] == 1000


@pytest.mark.parametrize("job, label, least", [
    (jobs.document_quality, "quality", 0.97), (jobs.document_toxicity, "toxic", 0.95)])
def test_labels_of_held_out_documents(spark, job, label, least):
    found = job(spark, sf_dir("sf0.1")).where("held_out")
    labels = jobs.read(spark, sf_dir("sf0.1"), "labels")
    rows = found.join(labels, "doc_id").select("predicted", label, "score").collect()
    assert np.mean([r[0] == r[1] for r in rows]) >= least
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_is_learned_from_whole_texts(spark):
    # Made-up texts: the bad ones turn to junk after 60 good lines.
    good = "A plain sentence about the weather."
    texts = ["\n".join([good] * (60 + i % 5) + ["@# $%^ ||| 0x!!"] * (300 * (i % 2))) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    model = train_quality_model(docs, labels)
    scores = model.score([t.encode() for t in texts])
    assert scores[::2].min() > 0.8 and scores[1::2].max() < 0.2


def test_line_marginals_equal_the_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(quality, "CHAIN_CELLS", 8)
    rng = np.random.default_rng(3)
    # Made-up texts of 1 to 7 lines; their groups hold a few texts each.
    texts = [b"\n".join(rng.choice([b"A good line.", b"", b"@@ ||", b"word word"], n)) for n in (3, 1, 7, 2, 5, 1)]
    lines = quality.Lines.of(texts)
    width = lines.features.shape[1]
    model = quality.QualityModel(np.zeros(width), np.ones(width), rng.normal(size=width + 1),
                                 rng.normal(size=(2, 2)), np.array([1.0, 0.0]))
    found = np.split(model.line_quality(lines), np.cumsum(lines.counts)[:-1])
    scores = np.split(lines.features @ model.weights[:-1] + model.weights[-1], np.cumsum(lines.counts)[:-1])
    for score, got in zip(scores, found):
        ways = np.array(list(product((0, 1), repeat=len(score))))
        weight = np.exp(ways @ score + model.moves[ways[:, :-1], ways[:, 1:]].sum(axis=1))
        assert np.allclose(got, weight @ ways / weight.sum())
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts])


def test_a_text_of_many_lines_among_short_ones_needs_little_memory():
    counts = np.array([100_000] + [2] * 5_000)
    groups = list(quality.alike_in_length(counts))
    assert sorted(np.concatenate(groups)) == list(range(len(counts)))
    assert all(len(g) == 1 or len(g) * counts[g].max() <= quality.CHAIN_CELLS for g in groups)


def test_gapped_insults_read_like_plain_ones():
    # Made-up spellings of one mild insult.
    spelled = [Words.of([t]).codes.tolist() for t in (b"idiot", b"i d i o t", b"id-iot", b"I.D.I.O.T")]
    assert all(s == spelled[0] for s in spelled)


def test_languages_of_held_out_documents(spark):
    found = jobs.document_languages(spark, sf_dir("sf0.01"))
    rows = found.join(jobs.read(spark, sf_dir("sf0.01"), "documents"), "doc_id").collect()
    tested = [r for r in rows if r.held_out and r.lang and r.text]
    assert np.mean([r.lang_pred == r.lang for r in tested]) >= 0.97
    assert all(r.lang_pred == "und" for r in rows if not re.search(r"[^\W\d_]", r.text or ""))


def test_rare_languages_are_learned(spark):
    # Made-up texts; three of 3,000 are in the second language.
    rows = [(i, "the weather is fine today", "en") for i in range(2_997)]
    rows += [(i, "žluťoučký kůň úpěl ďábelské ódy", "cs") for i in range(3_000, 3_003)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=50)
    assert model.languages == ["cs", "en"]


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up texts that differ only far behind their start.
    rows = [(i, "0 1 2 3 " * 2_000 + ("wxw " if i % 2 else "qzq ") * 30, "ab"[i % 2]) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    model = train_language_model(docs.withColumnRenamed("lang_pred", "lang"))
    found = detect_language(docs, model)
    assert all(r.lang_pred == "ab"[r.doc_id % 2] for r in found.collect())
    assert found.columns == ["doc_id", "lang_pred", "lang_score"]
    nothing = train_language_model(docs.withColumnRenamed("lang_pred", "lang").limit(0))
    assert {r.lang_pred for r in detect_language(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("group", [1 << 15, 7])
def test_nearest_vectors_equal_sql(spark, monkeypatch, group):
    monkeypatch.setattr("kpiwatch.llm.top_k.QUERY_GROUP", group)
    got = jobs.nearest_vectors(spark, sf_dir("sf0.01")).collect()
    assert sorted(map(tuple, got)) == sql_rows(NEAREST_VECTORS_SQL, "sf0.01", "embeddings")


def test_top_k_with_ties_and_odd_vectors(spark):
    vectors = [(i, [1.0, 0.5]) for i in range(40)] + [
        (40, None), (41, [1.0, None]), (42, [float("nan"), 1.0]), (43, [9.0]), (None, [1.0, 1.0])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = top_k(rows, F.col("vec_id") == 3, 5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [43, 0, 1, 2, 4]
    assert top_k(rows.limit(0), F.lit(True), 5).count() == 0


def test_main_text_follows_the_host(spark):
    page = ("<html><body><nav><a href='/'>Home</a></nav><div class='post-{0}'><h1>Title &amp; {0}</h1>"
            "<p>First  line<br>goes on.<p>Second <b>one</b>.<script>var a = '</p>';</script></div>"
            "<div class='comments'><p>Reader comment that is far longer than the article itself, "
            "on and on.</p></div><footer>Imprint</footer></body></html>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(3)]
    rows += [(8, None, None), (9, "http://a.example/y", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert texts[1] == "Title & 1\nFirst line goes on.\nSecond one."
    assert texts[8] == texts[9] == ""


@pytest.mark.parametrize("start, end", [
    ("<div class='page no-sidebar'>", "</div>"), ("<form id='page' action='/'>", "</form>"),
    ("<div class='has-sidebar'><form>", "</form></div>")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_clutter_names_around_the_whole_page_keep_the_article(start, end, tag):
    # Made-up page.
    page = (f"<body><a href='#a'>Skip</a>{start}<nav><a href='/'>Home</a></nav><{tag}><h1>Title</h1>"
            f"<p>All of the article's text.</p></{tag}><div class='sidebar'><p>Other news</p></div>"
            f"<div id='comments'><article class='comment'><p>Me too</p></article></div>{end}"
            "<footer>Imprint</footer></body>")
    assert main_text(page, None) == "Title\nAll of the article's text."


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_long_nested_pages_keep_their_headings(outer):
    # Made-up page; the host's path stands for pages without a heading.
    body = "\n".join(["A sentence of a long article."] * 200)
    page = (f"<html><body><{outer}><h1>Title</h1><p>Opening.</p><div class='body'><div>"
            f"<p>{body.replace(chr(10), '<p>')}</div></div></{outer}></body></html>")
    for host_path in (None, f"/html/body/{outer}/div.body"):
        assert main_text(page, host_path) == f"Title\nOpening.\n{body}"


@pytest.mark.parametrize("page, text", [
    ("<body>" + "<div class='elementor-widget'><p>Some text.</p></div>" * 4 + "</body>", ["Some text."] * 4),
    ("<main>" + "<div class='widget'><p>Some text.</p></div>" * 2 + "</main>", ["Some text."] * 2),
    ("<article><h1>T</h1><div class='market-share'><p>Some text.</p></div><p>More.</p></article>",
     ["T", "Some text.", "More."]),
    ("<header>Site</header><div class='post'><header><h1>T</h1></header><p>Some text.</p></div>", ["T", "Some text."]),
    ("<p>Some text." + "<a " * 50_000, ["Some text."]), ("<div>x" * 5_000, ["x"] * 5_000),
    ("<article><p>Some text.<div class='w-1/2'>Half</div></article>", ["Some text.", "Half"])])
def test_made_up_pages_keep_their_whole_text(page, text):
    assert main_text(page, None) == "\n".join(text)


def test_tied_votes_odd_pages_and_clashing_columns(spark):
    # Made-up pages: two templates with a vote each, and a column named like the result.
    rows = [(1, "http://h/1", "<div class='a1'><p>One text</p></div>", "old"),
            (2, "http://h/2", "<div class='b'><p>Two texts</p></div>", None), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, ""), (1, "One text"), (2, "Two texts")]
    assert found.columns == ["page_id", "url", "text"] and extract_main_text(pages.limit(0)).count() == 0


def test_pages_of_clutter_alone_have_no_text():
    # Made-up page.
    page = "<nav><a href='/'>Home</a></nav><aside><p>Other news</p></aside><footer>Imprint</footer>"
    assert main_text(page, None) == ""


def test_bpe_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    library, spec = tokenizers.Tokenizer.from_file(path), read_spec(path)
    texts = ["", "Hello WORLD's 123 it'll", "ΟΔΥΣΣΕΥΣ İ", "a\x1cb\x85c", "x<|endoftext|> y", "漢字かな 🎉",
             "thereinanon" * 400, "ab" * 60, "½ ٣ x²", None]
    texts += [r.text for r in jobs.read(spark, sf_dir("sf0.001"), "documents").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = decode_ids(encode_texts(docs, spec), spec).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert not Codec(spec).joined.all()


def test_long_words_are_not_kept():
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    codec = Codec(spec)
    first = codec.encode(["漢字かな" * 100 + " word", "word"])
    assert first == codec.encode(["漢字かな" * 100 + " word", "word"])
    assert max(map(len, [*codec.words, *codec.known_pieces])) <= 40


def test_empty_documents_of_a_full_source_get_no_extra_copy(spark):
    # Source "a" has few words and reaches its cap of twice its size.
    rows = [(i, None if i % 2 else "w w", "a") for i in range(40)] + [(100 + i, "w " * 50, "b") for i in range(40)]
    plan = mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.lit(1.0))
    assert {r.copies for r in plan.where("source = 'a'").collect()} == {2}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), s) for s, n in (("a", 900), ("b", 2000), ("c", 3000), (None, 700))
            for i in range(n)]
    docs = spark.createDataFrame([(i, t, s) for i, (_, t, s) in enumerate(rows)],
                                 "doc_id long, text string, source string")
    plan = mix_plan(docs, F.lit(1.0)).collect()
    assert sorted(plan) == sorted(mix_plan(docs, F.lit(1.0)).collect())
    total = sum(r.size for r in plan)
    targets = {r.source: (r.target, r.source_size) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert targets["a"][0] == 2 * targets["a"][1]
    for source, (target, _) in targets.items():
        assert abs(sum(r.taken for r in plan if r.source == source) - target) <= 7
    assert all(r.taken <= 2 * r.size for r in plan)


def test_mix_of_odd_rows_keeps_columns(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    mixed = mix_sources(docs, F.lit(None))
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mix_plan(docs.limit(0), F.lit(1.0)).count() == 0
