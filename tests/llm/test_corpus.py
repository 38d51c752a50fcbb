"""Corpus operators on small rows that are made up here, against brute force and exact round trips."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fraudlens.llm import fingerprints, language, line_dedup, mixing, ngram_join, personal_data, pieces, quality, secret_scan, wrappers
from fraudlens.llm.common import word_count

SCHEMA = "doc_id long, text string, lang string, source string"
LONG = " ".join(f"w{i}" for i in range(3000))
ODD = [(1, None, None, None), (2, "", "en", "b"), (None, "no id here at all", "en", "a"), (3, "same row", "en", "a"), (3, "same row", "en", "a"), (4, LONG, "de", "b")]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_gives_each_source_its_target(spark):
    rows = [(i, "x " * (i % 7 + 1), "en", "big" if i % 3 else "small") for i in range(300)] + ODD
    out = mixing.mix(frame(spark, rows), word_count(F.col("text"))).toPandas()
    assert len(out) == len(rows) and (out["taken"] <= 2 * out["size"]).all()
    assert abs(out.groupby("source", dropna=False)["target"].first().sum() - 1.5 * out["size"].sum()) < 1e-6
    for _, own in out.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 0.5
    assert mixing.mix(frame(spark, []), word_count(F.col("text"))).count() == 0


def test_quality_counts_equal_brute_force(spark):
    texts = ["a b c d e f a b c d e g", "one two\none two\n\n \n", "### $$ <x>", None, "", LONG, "x x x x x x x", "The cat and the dog. " * 30]
    got = {r["doc_id"]: r for r in quality.rate(frame(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {p for k, w in enumerate(windows) if windows.count(w) > 1 for p in range(k, k + 5)} if i != 5 else set()
        lines = [x for x in text.split("\n") if x.strip()]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 10 or 5 * len(repeated) > len(words))
    assert quality.rate(frame(spark, [])).count() == 0


def test_language_on_held_out_documents(spark, small_tables):
    documents = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    model = language.train(documents.where("doc_id % 3 <> 1"))
    held_out = language.identify(documents.where("doc_id % 3 = 1 and lang is not null and length(text) > 100"), model)
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    assert {model.predict(t) for t in (None, "", "12 !?", "½ ²")} == {("und", 0.0)}
    assert language.train(frame(spark, [])).predict("text") == ("und", 0.0)


def test_language_sample_holds_every_language(spark):
    # Twenty languages of one copied text each, and one whose texts have no letters; all made up.
    rows = [(i, f"word{'abcdefghijklmnopqrst'[i % 20]} und so", f"l{i % 20:02}", "a") for i in range(200)] + [(900, "12 !?", "none", "a")]
    model = language.train(frame(spark, rows), max_documents=1)
    assert model.languages == [f"l{i:02}" for i in range(20)]
    assert model.predict("wordc")[0] == "l02"


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [f"t{rng.randrange(5000)}" for _ in range(120)]
    rows = []
    for i in range(60):
        words = list(base) if i % 2 else [f"u{rng.randrange(5000)}" for _ in range(40)]
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        rows.append((100 + i, " ".join(words), "en", "s"))
    rows += [(300, "a b", "en", "s"), (301, "A  b\n", "en", "s"), (302, " \t", "en", "s"), (303, None, "en", "s"), (304, LONG, "en", "s"), (305, LONG + " end", "en", "s")]
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b] = group[a]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_prefix_tree_equals_pairwise_comparison():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 40)).astype(np.uint64)) for _ in range(150)]
    tree = ngram_join.PrefixTree(sets)
    for q in sets:
        want = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(q, s)) >= 75 * len(np.union1d(q, s))]
        assert sorted(tree.links(q, 75)) == want


def test_encoded_documents_keep_their_other_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = ODD + [(i, f"row number {i}", None, "b") for i in range(10, 700)]
    out = pieces.encode_documents(frame(spark, rows).coalesce(1).withColumn("ids", F.lit("replaced")).withColumn("_text", F.lit(None).cast("string")), path)
    assert out.columns == ["doc_id", "lang", "source", "_text", "ids"]
    wanted = [(d, lang, source, library.encode(text or "", add_eos=True)) for d, text, lang, source in rows]
    assert sorted(map(repr, map(tuple, out.drop("_text").collect()))) == sorted(map(repr, wanted))
    assert pieces.encode_documents(frame(spark, []), path).count() == 0


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, library, rng = pieces.PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(5)
    texts = ["", " ", " " * 45 + "x", "▁a", "\x00", "日本🙂", LONG] + ["".join(rng.choice(" abehnt\n1.,é▁🙂") for _ in range(40)) for _ in range(2000)]
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode(text)
        assert own.decode([*ids, own.end_id]) == library.decode([*ids, own.end_id])


def test_pieces_fit_exactly_if_merging_anew_keeps_them():
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    some = [t for t in model.ids if len(t) < 4][::37] + ["▁" * n for n in (1, 2, 3, 4, 8)] + ["aa", "a"]
    assert all(model._fit(a, b) == (model.merge(a + b) == [a, b]) for a in some for b in some)


def test_fingerprints_estimate_weighted_similarity(spark):
    a, b = [f"w{i % 90}" for i in range(200)], [f"w{i % 90 + 30}" for i in range(200)]
    known = fingerprints.fingerprints(frame(spark, [(1, " ".join(a), "", ""), (2, " ".join(b), "", ""), *((i and i + 10, *x) for i, *x in ODD)]).select("doc_id", "text"), slots=256)
    rows = {r["doc_id"]: r["fingerprint"] for r in known.collect()}
    got = spark.range(1).select(fingerprints.likeness(F.lit(rows[1]), F.lit(rows[2]))).first()[0]
    words = {*a, *b}
    want = sum(min(a.count(w), b.count(w)) for w in words) / sum(max(a.count(w), b.count(w)) for w in words)
    assert abs(got - want) < 0.13
    assert rows.keys() == {1, 2, 11, 12, None, 13, 14} and rows[11] == rows[12]


def test_page_text_without_furniture(spark):
    page = ('<html><head><title>t</title></head><body><nav><ul><li><a href="/">Home</a></li><li>Menu</li></ul></nav><div class="cookie-notice">We use</div>'
            '<div id="main{0}"><h1>Head {0}</h1><p>One &amp; two\n three<p>Last {0}</div><div id="comments">No</div><script>"</p>"</script><footer>F</footer></body></html>')
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(3)] + [(8, None, None), (9, "b", "")]
    got = {r["page_id"]: r["text"] for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Head {i}\nOne & two three\nLast {i}" for i in range(3)}, 8: "", 9: ""}


def page_texts(spark, *pages):
    rows = [(i, "https://a.example/x", page) for i, page in enumerate(pages)]
    return [r["text"] for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_page_text_after_an_open_head(spark):
    script = "<script>for(i=0;i<n;i++){} // don't</script>"
    assert page_texts(spark, f"<head><title>t</title>{script}<body><p>It's one</p>", f"<head>{script}</head><body><p>It's two</p>",
                      "<head><meta charset=utf-8><p>Three</p>", f"<body><p>A</p>{script}<p>It's four</p><svg><p>open</p>") == ["It's one", "It's two", "Three", "A\nIt's four\nopen"]


def test_page_text_beside_the_largest_part(spark):
    menu = "<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul>"
    long = " ".join(["many words"] * 30)
    assert page_texts(spark, f"<body>{menu}<div class=title><h1>Head</h1></div><div class=content><p>{long}</p></div><div class=closing>End</div>",
                      f"<body>{menu}<div class=title>Most of the text</div><div class=content>B</div>") == [f"Head\n{long}\nEnd", "Most of the text\nB"]
    assert page_texts(spark, "<body><article class=first>One</article><article class=second>Two</article>") == ["One\nTwo"]


def test_shared_lines_stay_in_the_last_document_only(spark):
    shared = "This line is in many documents"
    rows = [(i, f"own line number {i} of this text\n {shared.upper() if i == 2 else shared}\t\nshort", "", "") for i in range(1, 5)] + ODD
    # Document 4 occurs twice and keeps its line both times; nothing else in the odd rows is shared.
    got = sorted(((r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_shared_lines(frame(spark, rows), filter_bits=1 << 20).collect()))
    want = [(f"own line number {i} of this text\nshort", 3, 1) for i in (1, 2, 3)] + [(rows[3][1], 3, 0)] + [(t or "", 1, 0) for _, t, *_ in ODD]
    assert got == sorted(want)


def test_personal_data_spans():
    text = "a.b@x.example.org, 10.0.0.255 or 1.2.3.999; card 4111 1111 1111 1111 not 4111 1111 1111 1112; +1 (415) 555-0100"  # made up
    found = [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in personal_data.find_spans(text)]
    assert found == [("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-0100")]
    assert personal_data.find_spans("") == [] and personal_data.find_spans("account GB82 WEST 1234 5698 7654 32")[0].score > 0.8
    assert personal_data.find_spans("GB82 WEST 1234 5698 7654 33") == []


def test_bank_accounts_need_no_context():
    # Published example accounts and a made-up number.
    for before, account, after in [("Bankverbindung: ", "DE89 3704 0044 0532 0130 00", ""), ("", "DE89370400440532013000", " (IBAN)"), ("pay ", "BE68 5390 0754 7034", " BIC"),
                                   ("", "GB82 WEST 1234 5698 7654 32", " AND MORE"), ("SSN ", "123-45-6789", ""), ("", "123-45-6789", " is my SSN")]:
        text = before + account + after
        assert [text[s.start:s.end] for s in personal_data.find_spans(text)] == [account]
    assert personal_data.find_spans("DE88 3704 0044 0532 0130 00 123-45-6789") == []


def test_secret_scan_learns_from_labels(spark):
    # All codes are made up from hashes for this test.
    rows = spark.range(300).select("id", F.when(F.col("id") % 2 == 0, F.concat(F.lit('see token = "'), F.sha1(F.col("id").cast("string")), F.lit('" ok')))
                                   .otherwise(F.concat(F.lit("see commit "), F.sha1(F.col("id").cast("string")), F.lit(" ok"))).alias("text"), (1 - F.col("id") % 2).alias("secret"))
    found = secret_scan.candidates(rows, F.lit("a.py"))
    assert found.count() == 300 and found.where("code <> sha1(cast(id as string))").count() == 0
    judged = secret_scan.judge(found.where("id >= 200"), secret_scan.train(found.where("id < 200"), trees=5))
    assert judged.where(F.col("is_secret").cast("int") != F.col("secret")).count() == 0
    assert secret_scan.candidates(frame(spark, ODD), F.col("source")).count() == 0


def test_secret_candidates_of_any_form(spark):
    # All passwords and keys are made up for this test.
    cases = [('password = "', "hu!t#2", '" ok'), ("see api_key=", "kqzvbnmwkqzvbnmwkq", " ok"), ("{'db_password': '", "a b$c@d", "'}"), ("pwd: ", "x", ""), ("Authorization: Bearer ", "ab!c", ", then"),
             ("my_long_name_01_password=", "abc!defg", ";"), ('password: str = "', 'q\\\\"r', '"'), ('the API key "', "short", '"'), ("é commit ", "0123456789abcdef0123", " ok")]
    rows = spark.createDataFrame([(i, "".join(c)) for i, c in enumerate(cases)], "id long, text string")
    got = {(r["id"], r["start"], r["end"], r["code"]) for r in secret_scan.candidates(rows, F.lit("a.py")).collect()}
    assert got == {(i, len(a), len(a) + len(b), b) for i, (a, b, _) in enumerate(cases)}
    rows = spark.createDataFrame([("The author: Smith writes " + "x" * 100_000 + ' password "' + "y " * 50_000,)], "text string")
    assert [len(r["code"]) for r in secret_scan.candidates(rows, F.lit("a.py")).collect()] == [100_000]


@pytest.mark.parametrize("stage", range(5))
def test_pipeline_stages_take_odd_rows(spark, stage):
    import corpus_pipeline
    docs = frame(spark, ODD + [(9, "a sentence in plain words", "en", "a")]).withColumn("n_chars", F.length("text").cast("long"))
    out = corpus_pipeline.STAGES[stage][1](spark, docs, "")
    assert out.count() >= 1 and (stage == 4 or out.columns == docs.columns)


@pytest.mark.parametrize("stage", [0, 1, 2, 4])
def test_pipeline_hands_few_texts_at_a_time_to_python(spark, stage):
    import corpus_pipeline
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.unset(setting)
    docs = frame(spark, [(9, "a sentence in plain words", "en", "a")]).withColumn("n_chars", F.length("text").cast("long"))
    corpus_pipeline.STAGES[stage][1](spark, docs, "")
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
    assert max(r["n"] for r in spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n long").collect()) <= 1000
    spark.conf.set(setting, 7)  # a caller's smaller number stays
    corpus_pipeline.STAGES[stage][1](spark, docs, "")
    assert spark.conf.get(setting) == "7"
    spark.conf.unset(setting)


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "site-content right-sidebar", "post share-enabled", "search-results"])
def test_an_element_that_is_named_after_its_neighbours_keeps_its_text(spark, name):
    # Pages that are made up here: the article's element has a name that speaks of furniture.
    page = ("<body><div class='menu'><a href='/'>Home</a></div><div class='{}'><p>{}</p><div class='left-sidebar'>Also read this</div>"
            "<div class='comments'>First!</div></div></body>")
    rows = [(f"http://a.org/{i}", page.format(name, f"Story {i} is told in these words. " * 5)) for i in range(6)]
    got = {r["url"]: r["text"] for r in wrappers.extract(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {url: " ".join((f"Story {i} is told in these words. " * 5).split()) for i, (url, _) in enumerate(rows)}


def test_secret_scan_with_one_label_or_none(spark):
    # A made-up finding; the caller's own column begins with an underscore.
    rows = spark.createDataFrame([("token = 'abcDEF123456ghiJKL'", 0, 7)] * 2, "text string, secret int, _own int")
    found = secret_scan.candidates(rows, F.lit("a.py"))
    verdict = lambda labelled: [(r["_own"], r["score"], r["is_secret"]) for r in secret_scan.judge(found, secret_scan.train(labelled)).collect()]
    assert verdict(found) == [(7, 0.0, False)] * 2
    assert verdict(found.limit(0)) == verdict(found.withColumn("secret", F.lit(None).cast("int"))) == [(7, 1.0, True)] * 2
