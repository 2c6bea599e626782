"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, numbers and addresses here are made up for the tests.
"""

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from liftpulse.llm import (decontamination, language_model, line_dedup, mixing, near_duplicates, personal_data, quality,
                           queries, sharding, topk_index, web_archive)
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "to", "va") for b in ("n", "rt", "sk", "l", "mb", "dd", "x")]


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _prose(1, 120)
    texts = [None, "", " \n ", "one", "one", base, base, base + " end", base.upper(), _prose(2, 300),
             "intro\n" + _prose(3, 60), "other\n" + _prose(3, 60) + "\nlast", "x" * 100_000, _prose(4, 20_000)]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(5, base, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, area string")


def _sets(text, size):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, size, percent):
    rows = {r.doc_id: _sets(r.text, size) for r in docs.collect()}
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if 100 * len(rows[a] & rows[b]) >= percent * max(1, len(rows[a] | rows[b])):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in rows.items()}


def test_quoted_passages_alone_link_nothing(spark):
    one, two, three = (_prose(seed, 60) for seed in (11, 12, 13))
    quotes = " ".join(one.split()[:30] + three.split()[:30])
    texts = [f"{one} {two}", f"{two} {three}", quotes, f"{one} {two} end", _prose(14, 80)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(rows).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 2, 3: 0, 4: 4}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_every_text_of_a_repeated_id_is_linked(spark, size, percent):
    one, two = _prose(31, 120), _prose(32, 120)
    rows = [(1, one), (5, one), (5, two), (7, two + " end"), (8, _prose(33, 120))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size, percent)
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(1, 1), (5, 1), (5, 1), (7, 1), (8, 8)]


def test_one_of_equal_rows_stays(spark):
    rows = [(1, _prose(34, 60)), (1, _prose(34, 60)), (1, _prose(35, 60)), (2, _prose(34, 60)), (3, _prose(36, 60))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == sorted({rows[0], rows[2], rows[4]})


def test_repeated_passage_goes_from_the_later_text(docs):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got[10].removed_lines == 0 and got[11].text == "other\nlast" and got[0].text == ""


def test_short_closing_line_goes_with_a_repeated_passage(spark):
    passage = f"{_prose(21, 60)}\n{_prose(22, 30)}\n\n{_prose(23, 9)}"
    texts = [passage, passage, f"first\n{passage}\nlast", f"{_prose(21, 60)}\n{_prose(24, 30)}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_passages(rows).collect()}
    assert got == {0: (passage, 0), 1: ("", 4), 2: ("first\nlast", 4), 3: (_prose(24, 30), 1)}


def test_overlapping_repeats_keep_their_first_occurrence(spark):
    line = "one two three four five"
    rows = spark.createDataFrame([(0, "\n".join([line] * 20)), (1, "\n".join([line] * 12))], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(rows).collect()}
    assert got == {0: "\n".join([line] * 10), 1: ""}


def test_rows_keep_their_columns_in_shards(spark):
    rows = [(i % 30, f"text {i % 20}" if i % 7 else None, i, "x") for i in range(90)] + [(None, "lost", 0, "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int, slot string")
    got = sharding.shard_rows(docs, shards=4)
    assert got.columns == ["doc_id", "text", "size", "shard", "slot"]
    got = got.collect()
    assert sorted((r[:3] for r in got), key=repr) == sorted((r[:3] for r in rows), key=repr)
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in range(4) for k in range(23)]


def test_shards_are_even_and_keep_copies_together(spark):
    many = spark.range(200).withColumnRenamed("id", "doc_id").withColumn(
        "text", F.concat(F.lit("t"), (F.col("doc_id") % 60).cast("string")))
    rows = sharding.assign_shards(many).collect()
    places = sorted((r.shard, r.slot) for r in rows)
    assert places == [(s, k) for s in range(8) for k in range(25)]
    apart = sum(len({r.shard for r in rows if r.text_crc32 == c}) - 1 for c in {r.text_crc32 for r in rows})
    assert apart <= 14  # where a full shard's surplus begins and where a free place ends, a group may be cut
    assert sharding.assign_shards(many.limit(0)).count() == 0


def test_rates_meet_targets(spark, sf_medium):
    docs = queries.table(spark, sf_medium, "documents")
    rows = queries.language_mixture(spark, sf_medium).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    tokens = (rows.tokens * rows.rate).groupby(rows.lang).sum()
    assert 0 <= rows.rate.min() < 1 and rows.rate.max() <= mixing.MOST_RATE
    assert abs((rows.tokens * rows.rate).sum() / rows.tokens.sum() - 1) < 0.01
    for lang, share in queries.LANGUAGE_TARGETS.items():
        assert abs(tokens[lang] / tokens.sum() - share) < 0.03


def test_rates_of_few_texts_stay_bounded(spark):
    rows = [(i, "el ascensor sube" if i < 2 else "the lift goes up", "x") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labelled = spark.createDataFrame([(i, "es" if i < 2 else "en") for i in range(60)], "doc_id long, domain string")
    got = mixing.mix_to_targets(docs, labelled, {"en": 0.5, "es": 0.5}).toPandas().set_index("doc_id")
    assert got.copies[[0, 1]].tolist() == [4, 4] and len(got) == 2000
    kept = mixing.mix_to_targets(docs, labelled, {"en": 0.5, "es": 0.5}, least_rate=1.0).toPandas()
    assert kept.copies.min() == 1 and kept.copies.max() == 4
    assert mixing.mix_to_targets(docs.limit(0), labelled, {"en": 1.0}).count() == 0
    unlabelled = mixing.mix_to_targets(docs, labelled.limit(0), {"en": 0.5, "es": 0.5}).toPandas()
    assert (unlabelled.copies == 1).all()


def test_top_k_matches_sql(spark, sf_medium, odd_root):
    for root in (sf_medium, odd_root):
        columns, got = spark_rows(queries.nearest_vectors(spark, root))
        assert_same_rows(got, duck_rows(duck_connection(root), queries.NEAREST_VECTORS_SQL, columns), root)


def test_top_k_with_ties_and_broken_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(40, None), (41, [float("nan"), 1.0]), (42, [1e300, 0.0]), (43, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk_index.exact_top_k(table, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [42, 1, 2]


def test_personal_data_spans(spark):
    texts = ["mail a@b.com_c@d.de", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112", "é +1 (248) 555-6359", "0255.1.1.1 999.1.1.1",
             "IBAN GB82 WEST 1234 5698 7654 32", "a@b" + ".c" * 30_000, None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data_digest(personal_data.find_personal_data(frame)).collect()}
    assert got[0].spans == "email:5:12,email:12:19" and got[2].spans == "phone:2:19" and got[3].n_ip == 1
    assert got[1].n_card == 1 and got[1].spans == "card:4:23"
    assert "iban:5:32" in got[4].spans and got[5].n_email == 1
    assert got[6].base_sha256 == hashlib.sha256(b"").hexdigest()


PLAIN_KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def _holds(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark):
    draw = random.Random(5)
    signs = ["a", "Z", "@", "@", ".", ".", "-", "_", " ", "+", "(", "é", "\U0001f600", "\n", "7", "25", "0", "256", "1.2.3.4",
             "4111 1111 1111 1111", "411111111111111", "+1 (248) 555-6359", "a@b.de"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 24))) for _ in range(4_000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data_digest(personal_data.find_personal_data(frame)).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, name, m.end()) for k, (name, pattern) in enumerate(PLAIN_KINDS.items())
                       for m in re.finditer(pattern, text) if _holds(name, m[0]))
        listed = ",".join(f"{name}:{start}:{end}" for start, _, name, end in spans)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (text, listed, got[i].spans)


def test_time_of_personal_data_is_linear_in_the_text(spark):
    long = "12; " * 100_000 + "4111 1111 1111 1111 " + "a@b.de " * 3_000
    start = time.monotonic()
    rows = spark.createDataFrame([(1, long)], "doc_id long, text string")
    got = personal_data.personal_data_digest(personal_data.find_personal_data(rows)).first()
    spans = [(m.start(), m.end()) for m in re.finditer("a@b.de", long)]
    assert (got.n_card, got.n_email) == (1, 3_000) and time.monotonic() - start < 30
    assert got.spans.endswith(",".join(f"email:{a}:{b}" for a, b in spans))


def test_quality_on_held_out_labels(spark, sf_medium):
    labels = queries.table(spark, sf_medium, "labels")
    rows = queries.quality_scores(spark, sf_medium).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_quality_hears_words_of_equal_form(spark):
    draw = random.Random(4)
    good, bad = ["lift", "door", "hall", "ride", "stop"], ["spam", "junk", "fake", "lies", "scam"]
    texts = [" ".join(draw.choice(bad if i % 2 else good) for _ in range(40)) for i in range(300)] + ["", None, "x " * 90_000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(0, None), (999, 1)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels, F.lit(True)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(200, 300)) and scores[300] == scores[301] == 0.5
    assert {r.score for r in quality.score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "CHUNK_CHARS", 400)
    mark = "\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n"
    payloads = [None, "", mark, mark * 90, "a" * 1000, "a" * 1000, "é" * 499, "x\r\n\r\n\r\n", "WARC/1.1\r\n", "\r\n\r\nWARC/1.1"]
    pages = spark.createDataFrame([(i, "http://a.example/ b", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "archives"))
    got = {r.page_id: r for r in web_archive.archive_summary(spark, str(tmp_path / "archives")).collect()}
    for i, p in enumerate(payloads):
        data = (p or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 5) if i == 4 else ("response", None))


def _discounts(counts):
    """Modified Kneser-Ney discounts for counts of 1, 2 and more; fixed ones if a count of counts is missing."""
    n = [sum(c == i for c in counts) for i in range(5)]
    if not all(n[1:]):
        return lambda c: (0.0, 0.5, 0.75, 0.9)[min(c, 3)]
    y = n[1] / (n[1] + 2 * n[2])
    found = [0.0] + [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.0), i - 0.01) for i in (1, 2, 3)]
    return lambda c: found[min(c, 3)]


def test_language_model_equals_plain_counts(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(WORDS, weights=range(1, len(WORDS) + 1), k=draw.randint(0, 12))) for _ in range(300)]
    asked = [None, "", " \t", "Unseen words", *texts[:20], *(t.upper() + " new" for t in texts[20:30])]

    def tokens(text):
        return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w] + ["</s>"]

    pairs = Counter(pair for t in texts for pair in zip(["<s>"] + tokens(t), tokens(t)))
    count, seen, follows = Counter(w for t in texts for w in tokens(t)), Counter(w for _, w in pairs), Counter()
    for (before, _), n in pairs.items():
        follows[before] += n
    of_pair, of_word = _discounts(pairs.values()), _discounts(seen.values())
    free = Counter()
    for (before, _), n in pairs.items():
        free[before] += of_pair(n) / follows[before]
    spare = sum(map(of_word, seen.values())) / len(pairs)

    def chance(before, word):
        low = (seen[word] - of_word(seen[word])) / len(pairs) + spare / (len(count) + 1)
        own = (pairs[before, word] - of_pair(pairs[before, word])) / follows[before] if follows[before] else 0.0
        return own + (free[before] if follows[before] else 1.0) * low

    assert sum(chance("<s>", w) for w in [*count, "unseen"]) == pytest.approx(1)
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = language_model.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    assert len(rows) == len(asked)
    for row in rows:
        own = tokens(asked[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in count for w in own))
        assert row.base_score == pytest.approx(sum(
            math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in own))
        assert row.score == pytest.approx(sum(math.log10(chance(b, w)) for b, w in zip(["<s>"] + own, own)))


def test_language_model_is_a_distribution_and_beats_unigrams(spark):
    texts = [(i, _prose(i, 80).replace("kan", "kan lort")) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = language_model.train(docs.where("doc_id < 50"))
    vocabulary = sorted({w for i, t in texts if i < 50 for w in t.split()})
    single = spark.createDataFrame([(i, w) for i, w in enumerate([*vocabulary, "zzz"])] + [(-1, "")], "doc_id long, text string")
    own = language_model.Model(model, language_model._reachable(spark, model["path"]))
    batch = single.toArrow()
    first = {}
    for lo, _, words in language_model.word_slices(batch.column("text")):
        tokens, before, starts = language_model._tokens(words)
        _, _, _, whole = own.score(words)
        first |= {lo + i: s for i, s in enumerate(whole)}
    assert np.isfinite(list(first.values())).all()
    held = language_model.score(docs.where("doc_id >= 50"), model).toPandas()
    assert held.score.sum() > held.base_score.sum() and (held.n_known == held.n_tokens).all()


def test_leaks_copied_and_reworded(spark):
    item = _prose(77, 40).split()
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    texts = [_prose(5, 90), _prose(6, 70) + " " + " ".join(item) + " " + _prose(7, 50), " ".join(changed), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "short"), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(1, 1), (2, 1)}


def test_verbatim_copies_of_many_items_are_found(spark):
    draw = random.Random(8)
    items, around = ([" ".join(f"w{draw.randrange(4000)}" for _ in range(40)) for _ in range(640)] for _ in range(2))
    docs = spark.createDataFrame([(i, f"{a} {t} {a}") for i, (t, a) in enumerate(zip(items, around))], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [(i, i, 1.0) for i in range(640)]


def test_short_verbatim_items_in_long_texts_are_found(spark):
    draw = random.Random(9)
    items = [" ".join(f"w{draw.randrange(900)}" for _ in range(draw.randrange(8, 13))) for _ in range(1000)]
    texts = [" ".join([_prose(i, 60), item, _prose(i + 1000, 60)]) for i, item in enumerate(items)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert {(i, i) for i in range(1000)} <= found and len(found) < 1050


def test_short_items_count_as_whole_word_sequences(spark):
    texts = ["So: who built the  FIRST lift in town", "who built the very first lift", "lift", "built the first", None]
    items = ["Who built the first lift", "lift", " ", None, "who built the first lift in town", "first the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [
        (0, 0, 1.0), (0, 1, 1.0), (0, 4, 1.0), (1, 1, 1.0), (2, 1, 1.0)]


def test_pipeline_keeps_clean_documents(spark, sf_medium):
    placed = corpus_pipeline.run(spark, sf_medium)
    labels = queries.table(spark, sf_medium, "labels")
    kept = {r.doc_id for r in placed.select("doc_id").distinct().collect()}
    bad = {r.doc_id for r in labels.where("quality = 0").collect()}
    assert len(kept & bad) <= 0.05 * len(bad) and len(kept) > 700
    documents = queries.table(spark, sf_medium, "documents")
    assert placed.columns == [*documents.columns, "shard", "slot"]
    assert placed.select(*documents.columns).exceptAll(documents.crossJoin(spark.range(4)).drop("id")).isEmpty()
