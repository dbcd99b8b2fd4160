"""Corpus operators against brute-force versions, on rows made up for the tests."""

import hashlib
import os
import random
from math import log10

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketscout.llm import exact_dedup, language_model, line_dedup, outliers, packing, rule_ensemble, sharding, simhash, text, url_trust
from marketscout.llm.bpe import default_vocabulary, ids_and_text, token_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, kept int, part string"
WORDS = "the red fox jumps over lazy dogs while seven grey owls watch from old oak trees near a cold river".split()


def made_texts() -> list[str | None]:
    draw = random.Random(5)
    prose = [" ".join(draw.choices(WORDS, k=draw.randint(12, 90))) + ".\n" + " ".join(draw.choices(WORDS, k=9)) for _ in range(40)]
    near = [" ".join(prose[0].split() * 9 + [w]) for w in WORDS[:6]]
    odd = [None, "", " \n\t", "One", "É’s <|endoftext|> T̈ ΣΑΣ x", "long " * 30_000, "a\n\nB b\n" * 40]
    return prose + prose[:5] + [prose[7].upper()] * 4 + near + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 3}", 1, "x") for i, t in enumerate(made_texts())]
    rows += [rows[3], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def folded(value: str) -> str:
    return value.encode().translate(text.FOLD).decode()


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates_even_if_hashes_collide(docs, rows, weak):
    from pyspark.sql import functions as F

    options = {"content_hash": lambda t: F.length(t) % 3} if weak else {}
    found = exact_dedup.exact_duplicates(docs, keep="largest", **options).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(folded(t), []).append(i)
    expected = []
    for t, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(t.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_near_duplicates_link_like_all_pairs(docs, rows, monkeypatch):
    prints = {simhash.fingerprint(t.encode(), 4) for _, t in rows}
    root = {f: f for f in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    least = {}
    for i, t in rows:
        group = root[simhash.fingerprint(t.encode(), 4)]
        least[group] = min(least.get(group, 10**9), 10**9 if i is None else i)
    for dense in (128, 1):  # the second sends every bucket through the points halfway
        monkeypatch.setattr(simhash, "DENSE_BUCKET", dense)
        found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
        for i, t in rows:
            expected = least[root[simhash.fingerprint(t.encode(), 4)]]
            assert found[i] == (None if expected == 10**9 else expected)


def test_points_of_crowded_fingerprints_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(simhash, "DENSE_BUCKET", 8)
    crowd = [(1 << a) | (1 << b) for a in range(12) for b in range(a)]
    links = simhash.similar_fingerprints(spark.createDataFrame([(f,) for f in crowd], "f bigint"))
    assert {f for link in links.collect() for f in link} == set(crowd)
    assert "BroadcastExchange" not in links._jdf.queryExecution().executedPlan().toString()


def test_spanning_links_connect_what_is_near():
    draw = random.Random(3)
    apart = [draw.getrandbits(62) for _ in range(20)]
    chains = [base ^ (2 ** (3 * n) - 1) for base in (1 << 40, 0x7F << 50) for n in range(10)]
    prints = np.array(sorted(apart + chains), dtype="int64")
    links = simhash.spanning_links(prints, 4)
    assert len(links) == 18
    assert all((a ^ b).bit_count() <= 4 for a, b in links)


def test_one_document_of_each_near_group_stays(spark):
    long = " ".join(WORDS * 12)
    made = [(1, long, "v"), (2, long + " end", "v"), (3, "other words " * 9, "v"), (2, "nothing like the rest of them", None), (None, long, None)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, version string")
    stay = simhash.drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted(map(tuple, stay.collect()), key=str) == sorted((made[i] for i in (0, 2, 3)), key=str)
    again = spark.createDataFrame([(1, long), (1, long), (1, long + " end"), (None, "other words " * 9), (None, "other words " * 9)], "doc_id bigint, text string")
    assert sorted(r.doc_id or 0 for r in simhash.drop_near_duplicates(again).collect()) == [0, 1]


def test_tokens_equal_the_tokenizers_library(docs, rows):
    path = default_vocabulary()
    library = Tokenizer.from_file(path)
    ids = token_ids(docs["text"], path)
    for row in docs.select("text", ids_and_text(ids, path).alias("t")).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.t.ids == " ".join(map(str, expected))
        assert row.t.text == library.decode(expected, skip_special_tokens=False)


def test_repeated_lines_stay_in_the_first_document(docs, rows):
    first, expected = {}, []
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    for i, t in order:
        lines = t.split("\n")
        keys = [folded(line.strip(text.SPACE)) for line in lines]
        kept = [x for x, k in zip(lines, keys, strict=True) if len(k) < 10 or first.setdefault(k, i) == i]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(docs, counts=True)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_packing_is_gapless_and_near_its_bound(docs):
    placed = packing.pack_documents(docs, default_vocabulary(), capacity=256).toPandas()
    placed = placed.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 256
    assert placed.sequence_id.nunique() <= packing.fewest_bins(placed.length.to_numpy(), 256) + 1
    assert (placed.start == placed.piece * 256).all()


def test_equal_rows_are_packed_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 20)
    pieces = spark.range(200).selectExpr("1L doc_id", "0 piece", "7L length", "5L ids_crc32")
    placed = packing.pack_pieces(pieces, 70).toPandas()
    assert len(placed) == 200 and (placed.sequence_id // 2**32).nunique() > 1


def test_bounds_never_exceed_a_packing():
    draw = np.random.default_rng(2)
    for _ in range(200):
        lengths = draw.integers(1, 101, draw.integers(1, 60))
        assert packing.fewest_bins(lengths, 100) <= packing.best_fit_decreasing(lengths, 100)[2]


def test_shards_are_even_and_keep_equal_texts_together(docs):
    placed = sharding.balanced_shards(docs, 4).toPandas()
    sizes = placed.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(placed) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    assert (placed.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()


def test_groups_that_fit_a_shard_stay_whole_beside_a_larger_one(spark):
    made = ["copied"] * 400 + [f"pair {n // 2}" for n in range(240)] + [f"alone {n}" for n in range(560)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    placed = sharding.balanced_shards(docs, 8).toPandas()
    assert (placed.groupby("shard").size() == 150).all() and sorted(placed.doc_id) == list(range(1200))
    found = placed.groupby(placed.doc_id.map(made.__getitem__)).shard.nunique()
    assert found["copied"] > 1 and (found.drop("copied") == 1).all()


def test_linked_documents_move_to_their_neighbours(spark):
    draw = random.Random(8)
    docs = spark.createDataFrame([(n, f"text {n}") for n in range(100)], "doc_id bigint, text string")
    # Made-up communities of 10 documents, each linked to six others of its own.
    pairs = [(n, n // 10 * 10 + draw.randrange(10)) for n in range(80) for _ in range(6)] + [(None, 3), (5, 999_999)]
    links = spark.createDataFrame(pairs, "a bigint, b bigint")
    placed = sharding.balanced_shards(docs, 4, links=links).toPandas()
    sizes = placed.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and sorted(placed.doc_id) == list(range(100))
    home = dict(zip(placed.doc_id, placed.shard, strict=True))
    known = [(a, b) for a, b in pairs[:-2] if a != b]
    # A random placement cuts three quarters.
    assert sum(home[a] != home[b] for a, b in known) < 0.3 * len(known)


def test_word_frequencies_score_as_counted_by_hand(docs, rows):
    import zlib
    from collections import Counter

    learns = lambda i: i is None or zlib.crc32(str(i).encode()) % 5 != 1
    tokens = {(i, t): [*folded(t).encode().split(), b""] for i, t in rows}
    counts = Counter(w for i, t in rows if learns(i) for w in tokens[i, t])
    total, types = sum(counts.values()), len(counts)
    base = {i: sum(log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in ws) for (i, _), ws in tokens.items()}
    for r in language_model.language_scores(docs).collect():
        assert r.base_score == pytest.approx(base[r.doc_id], abs=1e-6, rel=1e-9)
        assert r.train_tokens == total and r.held_out != learns(r.doc_id) and r.score <= 0


def test_class_probabilities_add_up_and_follow_the_data():
    pairs = np.ones((64, 64))
    pairs[:, 5] = 400
    model = language_model.fit_log_bilinear(pairs)
    assert np.allclose(model.sum(axis=1), 1) and (model.argmax(axis=1) == 5).all()


def test_model_learns_which_word_follows_which(spark):
    draw = random.Random(4)
    couples = [(f"a{n}xx", f"b{n}xx") for n in range(20)]
    made = [" ".join(w for c in draw.choices(couples, k=50) for w in c) for _ in range(200)]
    tried = [f"{a} {couples[(n + turn) % 20][1]}" for turn in (0, 1) for n, (a, _) in enumerate(couples)]
    docs = spark.createDataFrame(list(enumerate(made + tried)), "doc_id bigint, text string")
    found = {r.doc_id: r.score - r.base_score for r in language_model.language_scores(docs).collect()}
    assert all(found[200 + n] > found[220 + n] + 0.5 for n in range(20))
    assert language_model.class_count(10**9) > 5 * language_model.class_count(10**6)


def test_rules_reject_repetition_and_keep_prose(docs):
    found = {r.doc_id: r for r in outliers.quality_report(docs).collect()}
    assert found[0].kept and not found[0].base_failed
    assert found[made_texts().index("long " * 30_000)].base_failed
    assert outliers.keep_usual_documents(docs).columns == docs.columns


def test_repeated_words_as_defined():
    words = [b"%d" % n for n in (1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 5, 7)]
    assert text.repeated_words(words) == 10
    assert text.repeated_words([b"a"] * 7) == 7 and text.repeated_words([b"a"] * 5) == 0


def test_classifier_learns_symbols_are_poor(spark):
    draw = random.Random(8)
    made = [" ".join(w + "#" * (i % 2) for w in draw.choices(WORDS, k=40)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id bigint, quality int")
    assert all(r.predicted == 1 - r.doc_id % 2 for r in rule_ensemble.quality_scores(docs, labels).collect())


def test_urls_by_rule_then_by_links(spark):
    link = '<a href="{}">'.format
    pages = spark.createDataFrame([
        (1, "http://A.bad.test/x?y", link("/own")),
        (2, "http://shop.test/", link("http://a.bad.test/x")),
        (3, "http://fine.test/#t", link("//shop.test/")),
        (4, "http://good.test/en/", None),
        (5, None, None),
        (6, "no scheme", link("http://a.bad.test/")),
    ], "page_id int, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(
        pages, [("bad.test/", "block"), ("good.test/", "block"), ("good.test/en/", "allow")]
    ).collect()}
    assert found == {
        1: ("a.bad.test", "/x", "bad.test/", "block"),
        2: ("shop.test", "/", None, "block"),
        3: ("fine.test", "/", None, "block"),
        4: ("good.test", "/en/", "good.test/en/", "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_few_blocked_pages_count_against_hosts_that_link_there(spark):
    pages = [(n, f"http://mixed.test/{'x' if n < 2 else 'y'}/", None) for n in range(5)]
    pages.append((5, "http://linker.test/", '<a href="http://mixed.test/x/">'))
    pages = spark.createDataFrame(pages, "page_id int, url string, html string")
    found = {r.page_id: r.verdict for r in url_trust.judge_urls(pages, [("mixed.test/x/", "block")]).collect()}
    assert found == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block"}


def test_stages_read_what_the_one_before_wrote(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda spark, folder, name: spark.range(5))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("half", lambda spark, docs, folder: docs.where("id > 2"))])
    result = corpus_pipeline.run(spark, "")
    assert result.count() == 2 and all(f.endswith(".parquet") for f in result.inputFiles()) and result.inputFiles()


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), line_dedup.drop_repeated_lines(none),
        packing.pack_documents(none, path), sharding.balanced_shards(none), language_model.language_scores(none),
        outliers.quality_report(none), rule_ensemble.quality_scores(none, labels),
    ):
        assert result.count() == 0


def test_filters_keep_columns_with_awkward_names(spark):
    draw = random.Random(6)
    made = [(n, " ".join(draw.choices(WORDS, k=60)), "en", "web", "a", "b", f"u{n}") for n in range(40)]
    names = ["doc_id", "text", "lang", "source", "lang_of", "source_of", "meta.url"]
    docs = spark.createDataFrame(made, names)
    labels = spark.createDataFrame([(n, n % 2) for n in range(40)], "doc_id bigint, quality int")
    for kept in (
        outliers.keep_usual_documents(docs), rule_ensemble.keep_good_documents(docs, labels),
        line_dedup.drop_repeated_lines(docs), simhash.drop_near_duplicates(docs),
    ):
        assert kept.columns == names
        assert all(r["meta.url"] == f"u{r.doc_id}" for r in kept.collect())
