"""Main texts, conversation starts and hard negatives against plain Python and SQL.

All pages, chat turns and vectors here are made up for the tests.
"""

import math
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from liftpulse.llm import conversation_trie, hard_negatives, page_text, queries
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

ARTICLE = "<h1>Lift &amp; shaft</h1><p>The car <b>stops</b>\n at every<br>floor.<p>Doors open slowly, then close."
TEXT = "Lift & shaft\nThe car stops at every floor.\nDoors open slowly, then close."


def _page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


FURNITURE = ("<nav><ul><li><a href='/'>Home</a></ul></nav><header>Site</header><div class='cookie-notice'>We use cookies.</div>"
             "<script>var t='</p><article>no';</script><aside>Ads and more</aside>")
BELOW = ("<section id='comments'><p>A reader says a lot about this lift, much more than the article itself does, "
         "and goes on and on about it.</p></section><form><p>Your mail</p></form><footer>&copy; Lifts</footer>")


@pytest.mark.parametrize("body, text", [
    (f"{FURNITURE}<article>{ARTICLE}</article>{BELOW}", TEXT),
    (f"{FURNITURE}<div class='post-17 layout with-sidebar'>{ARTICLE}<div class='ad'><div>Buy</div></div></div>{BELOW}", TEXT),
    (f"<article>{ARTICLE}<nav><a>next", TEXT),
    ("only text, 1 < 2 &amp 3", "only text, 1 < 2 & 3"),
    (FURNITURE, ""), ("", "")])
def test_one_page(body, text):
    assert page_text.Page(_page(body)).text(None) == text


def test_broken_markup_takes_linear_time():
    for mark in ("<", "<a ", "<!--", "<a href=\"", "<p>x", "<div>", "</", "<script>", "<nav>", "&"):
        page_text.Page(mark * 50_000).text(None)


def test_hosts_agree_on_the_container(spark):
    story = "<div class='story'><p>" + "Some running text about lifts. " * 5 + "</p></div>"
    teaser = "<div class='teaser'><p>" + "A long teaser for another story. " * 20 + "</p></div>"
    rows = [(i, f"https://Lifts.example/{i}", _page(story)) for i in range(9)]
    rows += [(9, "https://lifts.example/9?x", _page(story + teaser)), (10, None, _page(teaser)), (11, "https://other.example", None)]
    rows.append(rows[0])
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, path string, host int")
    got = sorted((r.page_id, r.text, r.n_chars) for r in page_text.extract_main_text(pages).collect())
    kept, other = ("Some running text about lifts. " * 5).strip(), ("A long teaser for another story. " * 20).strip()
    assert got == sorted([(i, kept, len(kept)) for i in [0, *range(10)]] + [(10, other, len(other)), (11, "", 0)])
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def _tree(rows, base, head):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {c: own.get(base(c), [])[:head(c)] + turns[head(c):] for c, turns in own.items()}
    nodes = defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    children, leaves, saves = Counter(k[:-1] for k in nodes if k), Counter(), Counter()
    for key, members in nodes.items():
        for d in range(len(key) + 1):
            leaves[key[:d]] += not children[key]
            saves[key[:d]] += (len(members) - 1) * len(key[-1][1]) if key else 0
    return sorted(((min(m), len(k), min(nodes[k[:-1]]) if k else None, len(m), children[k], leaves[k], saves[k],
                    sha256(",".join(str(c) for c in sorted(m) if len(built[c]) == len(k)).encode()).hexdigest())
                   for k, m in nodes.items()), key=lambda r: r[:2])


def _found(nodes):
    return sorted(map(tuple, nodes.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_tree_of_conversations(spark, coalesce):
    draw = random.Random(3)
    says = ["hi", "hi", "hello é", "", None, "why?"]
    rows = [(c, t if draw.random() > 0.1 else None, draw.choice(["user", "user", None]), draw.choice(says))
            for c in [-3, *range(0, 9000, 450)] for t in range(draw.randrange(1, 7))]
    rows += [(4, t, "user", "again") for t in range(6000)] + [(8, t, "user", "again") for t in range(6001)]  # long ones
    rows += rows[:5] + [(None, 1, "user", "lost")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, depth int")
    conv = F.col("conv_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)  # false: long ones span several tasks
    try:
        got = _found(conversation_trie.conversation_trie(frame, conv - conv % 900, F.abs(conv) % 4))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    long = {r[1]: r for r in got if r[0] == 4}
    assert long[1][3:7] == (2, 1, 1, 30_000) and long[6000][3:7] == (2, 1, 1, 5) and len(long) == 6000
    assert [r[:7] for r in got if r[1] == 6001] == [(8, 6001, 4, 1, 0, 1, 0)]
    rows = [r for r in rows if r[0] not in (4, 8)]
    small = frame.where("conv_id not in (4, 8) or conv_id is null")
    got = _found(conversation_trie.conversation_trie(small, conv - conv % 900, F.abs(conv) % 4))
    assert got == _tree(rows, lambda c: c - int(math.fmod(c, 900)), lambda c: abs(c) % 4)
    assert conversation_trie.conversation_trie(frame.limit(0), conv, F.lit(0)).count() == 0


def test_tree_of_odd_tables(spark, odd_root):
    rows = queries.table(spark, odd_root, "conversations").select("conv_id", "turn", "role", "text").collect()
    expected = _tree(map(tuple, rows), lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)
    assert _found(queries.shared_conversation_starts(spark, odd_root)) == expected


def test_hard_negatives_match_sql(spark, sf_medium, odd_root):
    for root in (sf_medium, odd_root):
        columns, got = spark_rows(queries.hard_negative_examples(spark, root))
        assert_same_rows(got, duck_rows(duck_connection(root), queries.HARD_NEGATIVES_SQL, columns), root)


def test_hard_negatives_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 2)
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1.5, 0.0, 0.25, 2.0]) for _ in range(draw.choice([3, 9]))], i % 3) for i in range(60)]
    odd = [(90, None, 1), (91, [1.0, None], 1), (92, [math.inf], 1), (93, [], 1), (94, [1.0], None), (None, [1.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, x string")
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in [*rows, odd[3]]}
    expected = []
    for a in range(0, 60, 10):
        score = {i: sum(x * y for x, y in zip(whole[a][0], v)) for i, (v, _) in whole.items()}
        order = sorted((i for i in whole if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == whole[a][1]][:5]:
            fits = [i for i in order if whole[i][1] != whole[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            expected += [(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(fits[:3])]
    assert got == sorted(expected) and len(got) > 20
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
