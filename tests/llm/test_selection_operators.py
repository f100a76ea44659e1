"""Hard negatives, importance resampling and main texts against brute force, on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfeed.llm import hard_negatives, importance_sampling, main_text
from tallyfeed.llm import text_arrays as ta

VECTORS = "vec_id long, label int, vector array<float>, score double, slot string, rank int"


def vector_rows(n: int, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centre = rng.normal(0, 0.2, 13)
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in np.float32(centre + rng.normal(0, 0.1, 13))]) for i in range(n)]
    # Equal vectors tie; odd rows take no part; a short vector ends in zeros.
    rows += [(n + i, i % 3, rows[0][2]) for i in range(12)]
    rows += [(n + 20, None, rows[1][2]), (n + 21, 1, None), (n + 22, 1, [1.0, None]), (n + 23, 1, [math.nan] * 13),
             (n + 24, 1, [math.inf] * 13), (None, 1, rows[2][2]), (n + 25, 2, rows[3][2][:5]), (n + 26, 2, []),
             (n + 27, 1, [3.5] * 13)]
    return rows


def expected_negatives(rows, every, n_positives=5, n_negatives=10):
    usable = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(
                x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * x) for x in vector]
            usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    out = set()
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(v, vector)) for i, (_, v) in usable.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if usable[i][0] == label][:n_positives]:
            near = [i for i in best if usable[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:n_negatives])}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows = vector_rows(300)
    # Repeated ids, alike and not.
    rows += [rows[7], rows[7], (8, 0, rows[9][2]), (40, 3, rows[41][2])]
    table = spark.createDataFrame([(*r, 0.5, "x", 1) for r in rows], VECTORS)
    want = expected_negatives(rows, 20)
    assert want
    for anchors, block in ((1024, 2048), (5, 32)):
        monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", anchors)
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_hard_negatives_without_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    lonely = spark.createDataFrame([(0, 1, [0.5], 0.5, "x", 1)], VECTORS)
    assert hard_negatives.mine_hard_negatives(lonely, F.lit(True)).count() == 0


def test_table_lookups_give_exact_products():
    rng = np.random.default_rng(5)
    for largest in (1, 300, hard_negatives.LARGEST):
        a, b = rng.integers(-largest, largest + 1, (9, 24)), rng.integers(-largest, largest + 1, (31, 24))
        got = hard_negatives.inner_products(hard_negatives.subset_sums(a), hard_negatives.bit_planes(b))
        assert (got == b @ a.T).all()


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def corpus(n: int, seed: int = 2) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(n)]
    texts += [None, "", " \n", "ONE", "一二三 " * 30, "x" * 5000 + " y", "a-b_c.d " * 40, "word " * 60_000]
    return [(i, t) for i, t in enumerate(texts)]


def test_run_checksums_equal_zlib():
    texts = [t for _, t in corpus(40)]
    import pyarrow as pa

    got = collections.Counter()
    for part in ta.slices(pa.array(texts)):
        for found, rows, _ in importance_sampling.word_runs(part, 997):
            got.update(zip((rows + part.first).tolist(), found.tolist()))
    assert got == collections.Counter((i, zlib.crc32(f.encode()) % 997) for i, t in enumerate(texts) for f in runs(t)[1])


def test_resampling_equals_brute_force(spark):
    docs, target = corpus(260), [t for _, t in corpus(30, 3)][:25]
    seen = collections.Counter(zlib.crc32(f.encode()) % 10000 for _, t in docs for f in runs(t)[1])
    wanted = collections.Counter(zlib.crc32(f.encode()) % 10000 for t in target for f in runs(t)[1])
    s, t = seen.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((seen[b] + 1) * t))) for b in range(10000)]
    want = {}
    for i, text in docs:
        n_words, features = runs(text)
        noise = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in features)
        want[i] = [n_words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    drawn = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(drawn[:20 * len(drawn) // 100]):
        want[i][4] = rank + 1
    table = spark.createDataFrame([(*d, 1.5, "x") for d in docs], "doc_id long, text string, score double, rank string")
    got = importance_sampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == want


def test_resampling_draws_repeated_rows_one_by_one(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(7, text)] * 30 + [(None, text)] * 5 + [(i, text) for i in range(100, 105)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance_sampling.resample(table, table.select("text"), percent=50).collect()
    assert len(got) == 40 and sorted(r.rank for r in got if r.rank) == list(range(1, 21))
    empty = importance_sampling.resample(table.limit(0), table.select("text"))
    assert empty.count() == 0 and "rank" in empty.columns


@pytest.mark.parametrize("n", [0, 1, 17, 50, 99, 100])
def test_first_rows_take_exactly_as_many(spark, n):
    rows = spark.createDataFrame([(i % 5 - 2, i // 10, i * 10 ** 15) for i in range(100)], "a long, b long, c long").cache()
    got = rows.filter(importance_sampling.first_rows(rows, ["a", "b", "c"], n)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, rows.collect()))[:n]


FIRST = "The council met on Monday, after weeks of talks, and agreed on a plan for the old harbour."
SECOND = "Work starts in spring, officials said, and should take two years."
OTHER = ("I think this is a terrible idea, honestly, and everyone, including my neighbour, agrees with me on it, "
         "as you can see from all the long letters, petitions, and posters in town.")

PAGES = {
    "classes": (f"""<body><div class="header"><a href="/">Site</a></div><div id="menu"><a href=a>One</a> <a href=b>Two</a>
        </div><div id="content"><h1>Title</h1><div class="lead"><p>Short.</p></div><div class="text"><p>{FIRST}</p><p>{SECOND}
        </div></div><div id="sidebar"><p>{OTHER}</p></div><div id="comments"><h2>Comments</h2><p>{OTHER}</p><p>{OTHER}</p></div>
        <div class="cookie-notice"><p>{OTHER}</p></div></body>""", f"Title\nShort.\n{FIRST}\n{SECOND}"),
    "comments inside": (f"""<header class="site-header"><h1>My site</h1></header><main><article class="post"><header><h1>Title</h1>
        </header><p>{FIRST}</p><blockquote>A quote</blockquote><ul><li>one<li>two</ul><section id="comments"><article
        class="comment"><p>{OTHER}</p></article></section></article></main><aside><p>{OTHER}</p></aside>""",
                        f"Title\n{FIRST}\nA quote\none\ntwo"),
    "table layout": (f"<table><tr><td><a href=1>aa</a><a href=2>bb</a><a href=3>cc</a><td><p>{FIRST}<p>{SECOND}</table>",
                     f"{FIRST}\n{SECOND}"),
    "uneven parts": (f"<div><div><p>{FIRST}<p>{SECOND}<p>{FIRST}</div><div><p>Ends.</div></div>",
                     f"{FIRST}\n{SECOND}\n{FIRST}\nEnds."),
    "one short paragraph": ("<nav><a href=x>Home</a></nav><article><p>Hi.</p></article><footer>All rights, all of them</footer>", "Hi."),
    "references": ("<p>a &amp; b &lt;p&gt; &#233;&nbsp;&#x4e00; &amp;lt; &unknown; AT&T</p>", "a & b <p> é 一 &lt; &unknown; AT&T"),
    "white space": ("<p> a\n\t <b>b</b>c <i> d</i><br>e </p>\n<p>\n</p>", "a bc d e"),
    "script": ('<script>var a = "</p><p>no</p>";</script><style>p{}</style><p>yes<!-- <p>no</p> --></p>', "yes"),
    "broken": ("""<p title="x>y" lang=don't>a <b>b</p><p>c</div></span><p""", "a b\nc"),
    "no markup": ("just text", "just text"),
    "only a menu": ("<nav><a href=x>Home</a></nav>", ""),
    "empty": ("", ""),
    "deep": ("<div>" * 30_000 + "x", "x"),
    "long": ("<article>" + f"<p>{FIRST}</p>" * 20_000 + "</article>", "\n".join([FIRST] * 20_000)),
}


@pytest.mark.parametrize("name", sorted(PAGES))
def test_main_text_of_page(name):
    page, want = PAGES[name]
    assert main_text.main_text(page) == want


def test_articles_of_a_table(spark):
    rows = [(i, page, "x") for i, (page, _) in enumerate(PAGES.values())] + [(99, None, "x"), (0, PAGES["classes"][0], "x")]
    table = spark.createDataFrame(rows, "page_id int, html string, text string")
    got = main_text.extract_articles(table).select("page_id", "text", "n_chars").collect()
    want = [*(text for _, text in PAGES.values()), "", PAGES["classes"][1]]
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(r[0], t, len(t)) for r, t in zip(rows, want)]
    assert main_text.extract_articles(table.limit(0)).count() == 0
