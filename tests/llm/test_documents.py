"""SimHash groups, languages, personal data, packing and pieces of small made-up documents."""

import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from adlytics.llm import language, packing, pieces, privacy, simhash

SCHEMA = "doc_id long, text string, lang string, fingerprint string, row string, score string"


def docs(spark, texts, langs=None):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in h) > len(h))


def test_simhash_components_match_brute_force(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [None, "", " \t", "One", "one", "a b", base, base.upper(), base.replace("word7 ", "other "), base + " end",
             "Ünder  the\x0bsea of green", "long " * 70_000, "x y z w"] + [base] * 5
    prints = [plain_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))}
    kept = simhash.drop_near_duplicates(docs(spark, texts))
    assert kept.columns == docs(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == set(component)
    assert simhash.near_duplicates(docs(spark, ["a"]).limit(0)).count() == 0


def test_repeated_rows_keep_one(spark):
    twice = docs(spark, ["same text here", "quite another one of them"]).union(docs(spark, ["same text here"]))
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(twice).collect()) == [0, 1]


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 64)
    values = np.random.default_rng(3).integers(0, 2**40, 30).tolist()
    values = sorted({v ^ 1 << b for v in values for b in range(20)} | set(values))
    found = simhash.fingerprint_groups(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert len({r.group for r in found}) == 30


def test_close_rows_match_brute_force():
    prints = np.unique(np.random.default_rng(0).integers(0, 2**12, 700, dtype=np.uint64) << np.uint64(30))
    for radius in (0, 2, 3):
        found = {(int(a), int(b)) for i, j in simhash.close_rows(prints, radius) for a, b in zip(i, j)}
        assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                         if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_language_on_held_out_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(table.where(~held))
    found = language.with_language(table.where(held & F.col("lang").isNotNull()), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_language_of_odd_texts(spark):
    learned = docs(spark, ["the cat and the dog", "der Hund und die Katze", None, "???"], ["en", "de", "en", "de"])
    model = language.train(learned)
    found = language.with_language(docs(spark, [None, "", "123 !", "the dog", "und der " * 200_000]), model)
    assert [(r.lang_pred, r.doc_id) for r in found.orderBy("doc_id").collect()] == [
        ("und", 0), ("und", 1), ("und", 2), ("en", 3), ("de", 4)]
    assert {r.row for r in found.collect()} == {"y"}
    assert language.train(learned.limit(0)).predict("some text") == ("und", 0.0)


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    found = sorted((m.start(), n, m.end(), k) for n, (k, p) in enumerate(PLAIN.items())
                   for m in re.finditer(p, text or "") if valid(k, m[0]))
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in found)


def test_personal_data_matches_the_plain_patterns(spark):
    # Addresses and numbers here are made up for the test.
    texts = [None, "", "a@b.co_x@y.zz", "1.2.3.4.5.6.7.8", "300.1.1.1 001.2.3.4 x@y", "card 4111 1111 1111 1111, +1 (386) 555-3733",
             "é日本𝒳 a@b.c 10.0.0.1", "+12+1234567890 1", "a" * 5000 + "@" + "b.c" * 9000, "1 " * 9000, "5.5.5.5@a.b"]
    found = privacy.sanitise(docs(spark, texts)).select("row.doc_id", "row.row", privacy.listed(F.col("spans")).alias("s"),
                                                        "clean_text").collect()
    assert {r.doc_id: r.s for r in found} == {i: plain_spans(t) for i, t in enumerate(texts)}
    clean = {r.doc_id: r.clean_text for r in found}
    assert clean[5] == "card [CARD], [PHONE]" and clean[6] == "é日本𝒳 [EMAIL] [IP]" and clean[0] is None
    assert {r.row for r in found} == {"y"}
    assert privacy.sanitise(docs(spark, ["a"]).limit(0)).count() == 0


def test_terms_that_reveal_an_address_are_removed(spark):
    # A made-up owner's nickname appears wherever the made-up address does, in changing company.
    told = [f"the {w} of zorbal sent {w}x me@zor.example today" for w in "apple berry cedar daisy elm fig".split()]
    copies = ["only copies of quixotic speak of him@far.example"] * 6
    other = [f"the thing number {k} of today" for k in range(200)]
    found = {r.doc_id: r.clean_text for r in privacy.sanitise(docs(spark, told + copies + other)).select(
        "row.doc_id", "clean_text").collect()}
    assert "zorbal" not in found[0] and "the apple of" in found[0] and "today" in found[0]
    assert found[6] == "only copies of quixotic speak of [EMAIL]"
    assert found[20] == other[8]


def cleaned(spark, texts):
    return [r.clean_text for r in privacy.sanitise(docs(spark, texts)).orderBy("row.doc_id").select("clean_text").collect()]


def filler(k, words=30):
    return " ".join(f"w{(k * 7919 + i * i * 31) % 997}" for i in range(words))


def test_terms_are_judged_behind_a_constant_word_and_beside_near_copies(spark):
    # Letters, names and addresses made up for the test.
    letters = [f"{filler(k)} yours zorbal Email: me@zor.example" for k in range(8)]
    copies = [f"{filler(500, 60)} quixotic Email: me@zor.example {k}" for k in range(40)]
    found = cleaned(spark, letters + copies + [filler(k) for k in range(1000, 1200)])
    assert all("zorbal" not in t and "yours" not in t and "[EMAIL]" in t for t in found[:8])
    assert all("quixotic" in t for t in found[8:48])


def test_copies_do_not_hide_a_revealing_term(spark):
    # Letters, names and addresses made up for the test; one text without the address is there for each name.
    letters = [f"{filler(k)} yours zorbal, me@zor.example" for k in range(20)]
    found = cleaned(spark, letters + [f"{filler(900)} zorbal"] * 400 + [filler(k) for k in range(1000, 1400)])
    assert all("zorbal" not in t for t in found[:20])


def test_revealing_terms_go_from_texts_without_the_address(spark):
    # Letters, names and addresses made up for the test.
    letters = [f"{filler(k)} yours zorbal{', me@zor.example' * (k < 38)}" for k in range(40)]
    found = cleaned(spark, letters + [f"{filler(k)} yours" for k in range(1000, 1400)])
    assert found[38:40] == [f"{filler(k)} yours " for k in (38, 39)]


def test_tokens_match_the_tokenizer_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    t.encode_special_tokens = True
    texts = [None, "", "  two  spaces \n\n and lines\n", "it's 日本 x\x1c y", "word " * 5000, "word " * 5000, "x" + " " * 150_000 + "y"] + [
        f"text {i} " * (i % 90) for i in range(300)]
    cut = packing.token_pieces(docs(spark, texts), tokenizer("byte_bpe_50k.json"), length=512)
    packed = packing.pack(cut, 512).collect()
    ids = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length <= 512
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*t.encode(x or "", add_special_tokens=False).ids, 0] for i, x in enumerate(texts)}
    sequences = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512
    assert len(sequences) <= -(-sum(sequences.values()) // 512) + 1
    whole = packing.training_sequences(packing.pack(cut, 512)).collect()
    assert all(len(s.ids) == 4 * s.length for s in whole) and len(whole) == len(sequences)
    assert packing.pack(cut.limit(0), 512).count() == 0


def test_groups_share_their_emptiest_bins(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    rows = spark.createDataFrame([(i, 10 + i * 37 % 90) for i in range(1500)], "doc_id long, length long")
    found = packing.pack(rows, 200).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("c")).collect()
    assert sum(r.c for r in found) == 1500 and max(r.n for r in found) <= 200
    assert len(found) <= sum(r.n for r in found) / 200 * 1.02 + 1


def test_local_search_empties_bins():
    rng = np.random.default_rng(0)
    lengths = rng.integers(300, 1400, 600).tolist()
    start = packing.best_fit(lengths, 2048)
    better = packing.improve([[*b] for b in start], lengths, 2048)
    assert sorted(i for b in better for i in b) == list(range(600))
    assert len(better) < len(start) and all(sum(lengths[i] for i in b) <= 2048 for b in better)


def test_pieces_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer("piece_bpe_32k.model")
    sp = SentencePieceProcessor(model_file=model)
    texts = [None, "", " ", "  a  b ", "▁a ▁▁ b", "é日本 𝒳\n\n x", "\x00 <s> <0x0A>", "many words " * 20_000]
    for r in pieces.decode(pieces.encode(docs(spark, texts), model), model).collect():
        want = sp.encode(texts[r.doc_id] or "", return_type="proto")
        data = (texts[r.doc_id] or "").encode()
        assert r.piece_ids == [p.id for p in want.pieces] and r.decoded_text == sp.decode(r.piece_ids)
        assert b"".join(data[a:b] for a, b in zip(r.piece_starts, r.piece_ends)) == data


@pytest.mark.parametrize("squeeze", [False, True])
def test_spans_follow_a_character_map(squeeze):
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2 as pb

    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        proto = pb.ModelProto.FromString(f.read())
    rules = pb.NormalizerSpec.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    proto.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    encoder, sp = pieces.PieceEncoder(proto.SerializeToString()), SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in ("ｶﾞ ① ½  x ", "  ﬁne\tlines\n", "plain text", ""):
        ids, starts, ends = encoder(text)
        want = sp.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in want]
        assert [text.encode()[a:b].decode() for a, b in zip(starts, ends)] == [p.surface for p in want]


def test_long_texts_are_judged_by_all_their_wording(spark):
    # Made-up letters: the second repeats the first but for a new ending, the third is new throughout.
    words = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    texts = [(0, words(0, 2000)), (1, words(0, 1800) + " " + words(5000, 5200)), (2, words(9000, 11000))]
    shared = spark.createDataFrame([("email:a@b.c", n, t) for n, t in texts], "entity string, text_no long, text string")
    assert sorted(r.text_no for r in privacy.independent_texts(shared).collect()) == [0, 2]


def test_an_unlabelled_corpus_stops_the_pipeline(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    with pytest.raises(ValueError, match="no language"):
        corpus_pipeline.identify_language(spark, docs, "")
    assert corpus_pipeline.identify_language(spark, docs.limit(0), "").count() == 0
