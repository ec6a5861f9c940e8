"""Operators for training text on small made-up rows, against brute force, round trips or known answers."""


import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from dimloom.llm import attention, jobs
from dimloom.llm.chat import ChatCodec, escape, unescape
from dimloom.llm.components import connected_components
from dimloom.llm.decontamination import drop_leaking_documents, find_leaks
from dimloom.llm.line_dedup import remove_repeated_lines
from dimloom.llm.lm_scoring import COPY, COPY_HALF, _subwords, copy_shares, read_training, score_corpus, word_beginnings
from dimloom.llm.main_text import extract_main_text
from dimloom.llm.pieces import PieceDecoder, PieceEncoder, encode_texts
from dimloom.llm.quality_classifier import fit_positive_unlabelled, score_quality
from dimloom.llm.quality_rules import fit_quality, keep_good_documents, text_counts
from dimloom.llm.simhash import keep_one_of_each_group, link_fingerprints, simhash_groups
from dimloom.llm.url_filter import judge_urls

DOCS = "doc_id bigint, text string, _removed string, rules string"  # two columns named like the operators' own
WORDS = [f"w{i}" for i in range(200)]
LONG = " ".join(WORDS[:60])


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def test_lines_one_word_apart_keep_the_earliest(spark):
    changed, added = LONG.replace("w30 ", "other "), LONG + " more"
    rows = [(3, f"{LONG}\nkept three"), (1, f"first\n{LONG}"), (2, f"{changed}\n{added}\nown line here"), (4, None), (5, ""), (None, LONG), (2, LONG)]
    got = {(r["doc_id"], r["text"]) for r in remove_repeated_lines(documents(spark, rows).drop("_removed")).collect()}
    assert got == {(3, "kept three"), (1, f"first\n{LONG}"), (2, "own line here"), (4, None), (5, ""), (None, ""), (2, "")}


def test_components_join_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("tile_rows", [3, 65536])
def test_tiles_link_what_all_pairs_link(spark, tile_rows):
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [int(p) ^ (1 << int(a)) ^ (1 << int(b)) for p in prints for a, b in rng.integers(0, 63, (4, 2))]
    values = np.unique(np.array([*prints.tolist(), *near], np.uint64))
    group = np.arange(len(values))
    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ v) <= 3):
            group[group == group[j]] = group[i]
    links = link_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint"), 3, tile_rows)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert len({roots.get(int(v), int(v)) for v in values.view(np.int64)}) == len(set(group.tolist()))


def test_simhash_groups_copies_and_empty_texts(spark):
    rows = documents(spark, [(5, "A b"), (2, "a  B"), (7, None), (9, ""), (8, LONG), (None, LONG)])
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups(rows).collect()}
    digest = xxhash.xxh64_intdigest(b"a b", 42)
    assert got[5] == got[2] == (digest - (1 << 64) * (digest >> 63), 2)
    assert got[7] == got[9] == (0, 7) and got[None][1] == 8
    assert sorted(r["doc_id"] for r in keep_one_of_each_group(rows).collect()) == [2, 7, 8]


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    other, near = " ".join(WORDS[60:120]), f"{LONG}\n"
    rows = [(1, LONG), (1, LONG), (None, near), (None, other), (None, "alone"), (3, near), (3, "third"), (None, "twice"), (None, "twice"), (None, "TWICE")]
    got = sorted((r["doc_id"] or 0, r["text"].lower()) for r in keep_one_of_each_group(documents(spark, rows)).collect())
    assert got == sorted([(1, LONG), (0, other), (0, "alone"), (3, "third"), (0, "twice")])


def test_counts_of_repeated_words():
    text = "a b c d e f g h\na b c d e f g h\n#x"
    assert text_counts(text) == (17, 18, 1, 1, 16) and text_counts(None) == (0, 0, 0, 0, 0)


def test_quality_models_tell_junk_from_text(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(w + ("$$$" if i % 3 == 0 else "") for w in rng.choice(WORDS, 60))) for i in range(150)]
    docs = documents(spark, [*rows, (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    kept = keep_good_documents(docs, fit_quality(docs, labels))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i in range(150) if i % 3}
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_positive_unlabelled(docs, labels)).collect()}
    assert min(scores[i] for i in range(150) if i % 3) > max(scores[i] for i in range(0, 150, 3)) and 0 <= scores[900] <= 1
    assert keep_good_documents(docs, fit_quality(docs, labels.limit(0))).count() == 150


def test_benchmark_passages_are_found_whole_and_nearly_whole(spark):
    items = spark.createDataFrame([(1, " ".join(WORDS[100:150])), (2, "Only three words"), (3, None), (None, "x")], "item_id bigint, text string")
    near = " ".join(WORDS[50:150]).replace("w149", "end")
    docs = documents(spark, [(1, near), (2, "before only THREE words after"), (3, LONG), (4, None), (5, "")])
    found = {r["doc_id"]: [(x["item_id"], x["start_word"]) for x in r["leaks"]] for r in find_leaks(docs, items).collect()}
    # The windows at 49 and 50 miss one shingle each: the first of equals counts.
    assert found == {1: [(1, 49)], 2: [(2, 1)], 3: [], 4: [], 5: []}
    assert {r["doc_id"] for r in drop_leaking_documents(docs, items).collect()} == {3, 4, 5}


def test_pieces_equal_the_library():
    model = jobs.piece_model()
    library, encoder, decoder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model), PieceDecoder(model)
    rng = np.random.default_rng(3)
    parts = [" ", "  ", "\n", "\t", "▁", "the", "Th", "é", "日本", "\U0001f600", "\x00", "x" * 70, "</s>", "ﬁ", "=="]
    texts = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(400)] + ["", " ", "ab" * 3000]
    ids = [x.tolist() for x in encoder.encode(texts)]
    assert ids == library.encode(texts) and encoder.differences == 0
    assert [decoder.decode(x) for x in ids] == [library.decode(x) for x in ids]


def test_wrong_merges_are_not_hidden_by_the_library():
    encoder = PieceEncoder(jobs.piece_model())
    encoder.pair_piece = np.roll(encoder.pair_piece, 1)  # each pair forms another pair's piece
    assert encoder.encode(["another sentence"])[0].tolist() != encoder.library.encode("another sentence")
    with pytest.raises(ValueError, match="parts of texts"):
        encode_texts(encoder, ["another sentence"])


def test_chat_turns_read_back_although_they_hold_control_strings():
    codec = ChatCodec(jobs.tokenizer_file(jobs.CHAT_RANKS))
    # Made-up turns full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|~end|>", "", "<~/s>"]
    roles = ["user", "assistant", "", "assistant"]
    ids, loss = codec.format(roles, texts)
    assert [codec.read(x) for x in ids] == list(zip(roles, texts))
    assert [unescape(codec.encoding.decode(i[m].tolist())) for i, m in zip(ids, loss)] == ["", texts[1], "", texts[3]]
    assert "</s>" not in escape(texts[0])


def test_urls_follow_the_longest_rule_and_then_the_models(spark):
    urls = [f"http://{a}.net/{b}/{i}" for i in range(60) for a, b in (("good", "en"), ("bad", "es"))]
    rows = [*enumerate(urls), (900, "http://X.good.org/en/5?q"), (901, "http://x.bad.org/es/7"), (902, None), (903, "none"), (904, "http://a.good.net/en/no/1")]
    got = judge_urls(spark.createDataFrame(rows, "page_id int, url string"), [("allow", "good.net/en/"), ("block", "bad.net/"), ("block", "good.net/en/no/")])
    by = {r["page_id"]: r for r in got.collect()}
    assert (by[900]["host"], by[900]["path"], by[900]["rule"], by[900]["verdict"]) == ("x.good.org", "/en/5", None, "allow")
    assert by[901]["verdict"] == "block" and by[902]["host"] == by[903]["path"] == "" and by[904]["rule"] == "good.net/en/no/"


def test_pages_give_their_article_only(spark):
    page = "<html><head><title>t</title></head><body><nav>menu</nav><div class='{}'><h1>A&amp;B</h1><p>one\n two</p><script>'</p>'</script><div class='comments'>c</div></div><footer>f</footer></body></html>"
    rows = [(i, f"http://h/{i}", page.format("post")) for i in range(4)] + [(9, None, None), (10, "http://h/10", ""), (11, "http://k/", "<article>x</article>y")]
    got = {r["page_id"]: r["main_text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {**{i: "A&B\none two" for i in range(4)}, 9: "", 10: "", 11: "x"}


def page_texts(spark, pages):
    rows = [(i, "http://h/", html) for i, html in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    return [r["main_text"] for r in sorted(got, key=lambda r: r["page_id"])]


def test_text_that_a_hosts_pages_share_is_template_whatever_its_name(spark):
    page = "<body><article><div class='x1'>Our shop is open</div><p>own text {0}</p><p>Call us</p><p>more of {0}</p></article></body>"
    assert page_texts(spark, [page.format(i) for i in range(5)]) == [f"own text {i}\nmore of {i}" for i in range(5)]
    # Copies of one page share all their text and keep it.
    assert page_texts(spark, [page.format(1)] * 4) == ["Our shop is open\nown text 1\nCall us\nmore of 1"] * 4


def test_the_template_takes_changing_menus_and_leaves_near_copies(spark):
    menu = "<div class='q7'><a href='/a'>Go {0}</a> <a href='/b'>See {0}</a></div>"
    page = f"<body>{menu}<div class='q8'>Closed today</div><div class='q9'>{{1}}<p>last words of {{0}}</p></div></body>"
    report = "".join(f"<p>paragraph {i} of a report that several pages carry</p>" for i in range(4))
    bodies = [report] * 3 + ["<p>another text</p>", "<p>a third one<br>in two lines</p>"]
    want = ["\n".join(f"paragraph {i} of a report that several pages carry" for i in range(4))] * 3 + ["another text", "a third one in two lines"]
    assert page_texts(spark, [page.format(i, b) for i, b in enumerate(bodies)]) == [f"{b}\nlast words of {i}" for i, b in enumerate(want)]


def test_only_names_of_parts_hide_text_and_closed_drawings_hide_nothing(spark):
    page = "<article><p>a<svg/>b</p><div class='share-price'>up 3</div><div class='related-work'>c</div><div class='share-buttons'>d</div><div id='comments'>e</div></article>"
    assert page_texts(spark, [page]) == ["ab\nup 3\nc"]


def test_pages_keep_their_other_columns_and_may_be_none(spark):
    rows = [(1, "http://h/", "<p>a</p>", "x", "y"), (1, "http://h/", "<p>a</p>", "x", "y"), (None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, _host string, _template string")
    got = extract_main_text(pages)
    assert {tuple(r) for r in got.collect()} == {(*rows[0], "a"), (*rows[2], "")}
    assert got.count() == 3 and extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><p>text {}</p></body>", "<article class='social-policy'>text {}</article>", "<body><form><div>text {}</div></form></body>",
    "<div class='with-sidebar w-1/2'><article>text {}</article></div><div class='comments'>a much longer comment on it, number {}</div>",
])
def test_names_do_not_hide_what_holds_the_text(spark, page):
    assert page_texts(spark, [page.replace("{}", str(i)) for i in range(4)]) == [f"text {i}" for i in range(4)]


def test_all_columns_and_articles_of_a_page_stay_in_order(spark):
    columns = "<div class='lead'>lead {0}</div><div class='body'>a long column of text {0}, and more of it</div><div class='end'>end {0}</div>"
    assert page_texts(spark, [columns.format(i) for i in range(4)]) == [f"lead {i}\na long column of text {i}, and more of it\nend {i}" for i in range(4)]
    articles = "<article class='a'>first {0}</article><article class='b'>the second and longer {0}</article>"
    assert page_texts(spark, [articles.format(i) for i in range(4)]) == [f"first {i}\nthe second and longer {i}" for i in range(4)]


def test_attention_scores_each_id_once_and_sees_no_future():
    rng = np.random.default_rng(4)
    lengths = np.array([1, 130, 12, 60])
    ids = np.resize(np.array([5, 9, 7]), lengths.sum())
    model = attention.AttentionModel(np.bincount(ids, minlength=20), np.arange(20) < 8)
    model.train(ids, np.roll(ids, 1), 150)
    whole = model.log_probabilities(ids, lengths)[0]
    changed = ids.copy()
    changed[100:131] = rng.integers(0, 20, 31)
    assert np.allclose(whole[:100], model.log_probabilities(changed, lengths)[0][:100], atol=1e-4)
    assert whole[20:].mean() > -0.5


def test_word_probabilities_never_sum_to_more_than_one():
    """A toy vocabulary: ids 2 to 4 begin words, 5 to 7 go on; all words of up to seven ids after two contexts."""
    rng = np.random.default_rng(6)
    begins = np.isin(np.arange(8), [2, 3, 4])
    model = attention.AttentionModel(np.full(8, 5), begins)
    text = rng.choice(8, 4000)
    model.train(text, np.roll(text, 1), 100, 0.3)
    for context in ([3, 6], [4, 4, 7]):
        total = []
        for length in range(1, 8):
            rest = np.array(np.meshgrid(*[[0, 1, 5, 6, 7]] * (length - 1))).reshape(length - 1, -1).T if length > 1 else np.zeros((1, 0), int)
            words = np.array([[b, *r] for b in (2, 3, 4) for r in rest])
            texts = np.column_stack([np.tile(context, (len(words), 1)), words, np.full(len(words), 2)])
            logs, start = (x.reshape(texts.shape) for x in model.log_probabilities(texts.ravel(), np.full(len(texts), texts.shape[1])))
            at = len(context)
            total.append(np.exp(logs[:, at:-1].sum(axis=1) + start[:, -1] - start[:, at]).sum())
        assert 0.5 < sum(total) <= 1 + 1e-5 and total[-1] < total[0]


def test_every_id_has_a_chance_and_all_sum_to_one():
    model = attention.AttentionModel(np.arange(50), np.arange(50) % 3 == 0)
    texts = np.array([[7, 9, i] for i in range(50)])
    logs, begins = (x.reshape(50, 3)[:, 2] for x in model.log_probabilities(texts.ravel(), np.full(50, 3)))
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4) and np.exp(logs)[::3].sum() == pytest.approx(np.exp(begins[0]), abs=1e-4)


def test_only_first_ids_begin_words():
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    words = ["the", "a\u2581b", "\u2581", "\u200b", "x\x00y", "\ufb01", "\u65e5\u672c", "\u2581\u2581"]
    ids, begins = _subwords(library, [w.encode() for w in words]), word_beginnings(library)
    assert all(begins[i[0]] and not begins[i[1:]].any() for i in ids) and len(set(map(tuple, ids))) == len(words)


def test_scores_of_a_corpus(spark):
    rows = documents(spark, [(i, "the cat sat on the mat " * 5) for i in range(6)] + [(7, "dog"), (8, None), (8, None)])
    got = score_corpus(rows, F.col("doc_id") < 7, jobs.piece_model()).collect()
    by = {r["doc_id"]: r for r in got}
    assert len(got) == 9 and by[0]["train_tokens"] == 6 * 31 and (by[7]["n_tokens"], by[7]["n_known"], by[8]["n_tokens"]) == (2, 1, 1)
    assert by[7]["base_score"] == pytest.approx(np.log10(1 / 193) + np.log10(7 / 193)) and by[0]["score"] < 0


def test_every_word_is_there_to_learn_from(spark):
    texts = [" ".join(WORDS[i % 7:]) for i in range(300)] + ["", None]
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    expected = [i for t in texts for ids in _subwords(library, [*(t or "").encode().split(), b" "]) for i in ids]
    rows = documents(spark, list(enumerate(texts))).coalesce(1)
    found = read_training(rows, jobs.piece_model()).collect()
    passages = [r for r in found if r["ids"] is not None]
    assert [i for r in passages for i in r["ids"]] == expected and {r["row"] % 2 for r in passages} == {0, 1}
    assert [r["before"] for r in passages[1:]] == [r["ids"][-1] for r in passages[:-1]]
    assert sum(r["n"] for r in found if r["word"] is not None) == sum(len((t or "").split()) + 1 for t in texts)


def test_training_predicts_every_id(monkeypatch):
    seen = []
    monkeypatch.setattr(attention.AttentionModel, "learn", lambda self, ids, target, rate: seen.append(target) or 0.0)
    for n in (32, 33, 100_001):
        ids = np.arange(n)
        attention.AttentionModel(np.ones(50), np.arange(50) % 3 == 0).train(ids, ids, 10)
        assert set(np.concatenate([t.ravel() for t in seen])) == set(range(n))
        seen.clear()


def test_the_size_of_parts_changes_nothing(monkeypatch):
    rng = np.random.default_rng(3)
    ids, lengths, found = rng.zipf(1.5, 5000) % 300, np.array([1, 4000, 31, 968]), []
    for part, rows in ((64, 4096), (5, 100)):
        monkeypatch.setattr(attention, "PART", part)
        monkeypatch.setattr(attention, "ROWS", rows)
        model = attention.AttentionModel(np.bincount(ids, minlength=300), np.arange(300) % 2 == 0)
        model.train(ids, np.roll(ids, 1), 5)
        found.append(np.concatenate(model.log_probabilities(ids, lengths)))
    assert np.allclose(*found, atol=1e-2)


def test_reading_counts_every_subword(spark):
    rows = read_training(documents(spark, [(i, " ".join(WORDS[i % 7:])) for i in range(300)]), jobs.piece_model()).collect()
    counts = np.zeros(40_000, int)
    for r in rows:
        if r["ids"] is None and r["word"] is None:
            counts[r["before"]] += r["n"]
    assert (counts == np.bincount([i for r in rows for i in r["ids"] or []], minlength=40_000)).all() and counts.any()


def test_several_learners_share_the_passages(spark, monkeypatch):
    monkeypatch.setattr("dimloom.llm.lm_scoring.LEARNER_IDS", 500)
    rows = documents(spark, [(i, "the cat sat on the mat " * 20) for i in range(30)])
    scores = {round(r["score"], 6) for r in score_corpus(rows, F.lit(True), jobs.piece_model()).collect()}
    assert len(scores) == 1 and scores.pop() < 0


def test_copying_counts_only_earlier_words_of_the_same_text():
    texts = [[3, 1, 3, 3, 2], [3], [1, 1]]
    word, text, place = (np.array(x) for x in zip(*[(w, t, i) for t, words in enumerate(texts) for i, w in enumerate(words)]))
    fresh, copied = copy_shares(word, text, place)
    expected = [COPY * words[:i].count(w) / (i + COPY_HALF) for words in texts for i, w in enumerate(words)]
    assert np.allclose(copied, expected)
    # What copying can give to all words together is what the other models leave to it.
    assert np.allclose(1 - fresh, COPY * place / (place + COPY_HALF))


def test_rare_words_score_like_common_ones(spark, monkeypatch):
    rows = documents(spark, [(i, f"one two three w{i} one w{i}") for i in range(8)])
    whole = {r["doc_id"]: r["score"] for r in score_corpus(rows, F.lit(True), jobs.piece_model()).collect()}
    monkeypatch.setattr("dimloom.llm.lm_scoring.COMMON", 4)
    joined = {r["doc_id"]: r["score"] for r in score_corpus(rows, F.lit(True), jobs.piece_model()).collect()}
    assert joined == pytest.approx(whole)


def test_callers_columns_keep_their_values(spark):
    names = ["rules", "leaks", "_REMOVED", "_key1", "_key2", "_nth", "_id", "_hash", "_gone"]
    rows = [(i, f"{LONG} {i}\n" + " ".join(f"t{i}x{j}" for j in range(40)), *[f"{n}{i}" for n in names]) for i in range(3)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", *[f"{n} string" for n in names]]))
    items = spark.createDataFrame([("q", " ".join(f"q{i}" for i in range(20)))], "item_id string, text string")
    stages = [keep_good_documents(docs, None), keep_one_of_each_group(docs), drop_leaking_documents(docs, items), remove_repeated_lines(docs, into="n").drop("n")]
    for kept in stages:
        assert kept.columns == docs.columns
        found = {r["doc_id"]: tuple(r)[2:] for r in kept.collect()}
        assert found and all(found[r[0]] == r[2:] for r in rows if r[0] in found)
