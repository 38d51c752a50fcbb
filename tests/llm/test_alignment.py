"""Token alignment against a plain comparison of the two libraries' tokens; all texts are made up here."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from tokenizers import Tokenizer

from fraudlens.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The cat sat, didn't it?", "a  b\n\n  next\tline \n end  ", " ", "\n", "x ", "<|endoftext|> <s> </s> plain", "no▁such", "", None,
         "naïve café — 東京都に行きました。次の駅", "1234567 3.14 $%^ ''s 's's", "\x1c a\x1c b \x85 c d 　e", "🙂🙂 ok", "same words here", "same words here"]


@pytest.fixture(scope="module")
def pair():
    return alignment.TokenizerPair(*FILES)


@cache
def tokenizer():
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    return first


def plain(pair, text):
    """Groups as text, and all links, by comparing every token with every other."""
    whole = " " + (text or "")
    a = tokenizer().encode(whole, add_special_tokens=False).ids
    b = pair.b.encode(text or "")
    spans = []
    for ids, table in ((a, pair.bytes_a), (b, pair.bytes_b)):
        if not text or b"".join(table[i] for i in ids) != whole.encode():
            return "", [], 0, 0, 0
        ends = [sum(len(table[i]) for i in ids[:n + 1]) for n in range(len(ids))]
        spans.append([(i, e - len(table[i]), e) for i, e in zip(ids, ends)])
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = [[",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans] for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    return ";".join("|".join(g) for g in groups), links, len(a), len(b), len(groups)


def expected(pair, texts):
    found = [plain(pair, t) for t in texts]
    held = Counter(link for _, links, *_ in found for link in set(links))
    highest = defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    return [(a, b, g, len(links), hashlib.sha256(text.encode()).hexdigest() if text else "",
             sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links)) for text, links, a, b, g in found]


@pytest.mark.parametrize("size", [alignment.RANGE, 7])
def test_counts_equal_a_plain_comparison(spark, pair, size):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices(["a", "the", " ", " ", "\n", "'s", "东京", ".", "Ünder", "12", "\t"], k=40)) for _ in range(60)] + ["京都" * 30 + "。" + "大阪" * 30]
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    got = alignment.link_counts(spark.createDataFrame(rows, "doc_id long, text string, pairs string"), *FILES, size=size).collect()
    want = sorted((i or -1, *w) for (i, *_), w in zip(rows, expected(pair, texts)))
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == want


def test_fragments_compose_in_any_bracketing(pair):
    text = " One word, then 東京都に行きました。次の駅は and the rest of a longer sentence"
    parts = []
    for a, at_a, b, at_b in alignment.ranges(text[1:], 6):
        parts.append(pair.fragment(pair.tokens_a(a, at_a), pair.tokens_b(b, at_b)))
    left = right = None
    for p in parts:
        left = p if left is None else pair.compose(left, p)
    for p in reversed(parts):
        right = p if right is None else pair.compose(p, right)
    assert len(parts) > 5 and any(p.closed is None for p in parts)
    both = [pair.row(pair.whole(x)) for x in (left, right)]
    assert [[*map(str, x)] for x in both] == [[*map(str, pair.rows([text[1:]])[0])]] * 2


def test_very_long_runs(spark, pair):
    rows = [(1, "a" + " " * 1_200_000 + "b"), (2, "x" * 300_000)]
    got = {r["doc_id"]: r["n_a"] for r in alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string"), *FILES).collect()}
    assert got == {i: len(tokenizer().encode(" " + t, add_special_tokens=False).ids) for i, t in rows}


def test_empty_table(spark):
    assert alignment.link_counts(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
