"""Fill-in-the-middle texts, piece encoding and the manifest, against plain versions over whole lists."""

import os
import random
import zlib
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F

from rivulet.llm import infill, manifest, pieces

DOCS = "doc_id long, source string, lang string, n_chars long, text string"
LETTERS = "abcdeth inoérß\n\t''strevlmd 漢　😀aaaa12!!ΑΣς İ#$%&\x85\xa0\x1c\x00▁"
ODD = ["", None, " ", "\n", "  two  spaces ", "<P>", "a<S>b", "<<<", "漢字かな交じり文" * 3000, "x" * 9000,
       "\U0001f600" * 5000, "many words " * 4000]


def digest(text):
    return sha256(text.encode()).hexdigest()


def made_texts(n, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 80))) for _ in range(n)]


def documents(spark, texts, langs=("en", "de", None, "")):
    """Rows with nulls, one repeated row, and a column that the operators have a name for themselves."""
    rows = [(i, f"s{i % 3}" if i % 5 else None, langs[i % len(langs)], len(t) if t and i % 4 else None, t)
            for i, t in enumerate(texts)]
    return rows, spark.createDataFrame([*rows, rows[-1]], DOCS).withColumn("n", F.lit("x")).withColumn(
        "digest", F.lit("y")).repartition(5)


def test_middle_moves_and_returns(spark):
    texts = [*made_texts(400), *ODD]
    rows, docs = documents(spark, texts)
    forms = set()
    moved = infill.with_moved_middle(docs)
    found = moved.withColumn("text", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        text = texts[r.doc_id] or ""
        h = [int(digest(f"1:{r.doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        p, m, s = text[:a], text[a:b], text[b:]
        if not text or any(k in text for k in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            wanted = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            wanted = ("spm", a, b - a, f"<S>{s}<P>{p}<M>{m}")
        else:
            wanted = ("psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == wanted
        assert r.n == len(text) and r.text == text
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}
    assert infill.with_moved_middle(docs.limit(0)).count() == 0


def test_words_are_never_cut(spark):
    texts = [" lead and  white\nspace\there ", "one", "  ", "é漢 word " * 3000]
    _, docs = documents(spark, texts)
    for seed in range(12):
        for r in infill.with_moved_middle(docs, infill.WORDS, seed).where("form != 'plain'").collect():
            text, cuts = texts[r.doc_id], (r.prefix_chars, r.prefix_chars + r.middle_chars)
            assert r.n == max(1, len(text.split()))
            assert all(c in (0, len(text)) or text[c - 1].isspace() and not text[c].isspace() for c in cuts)


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*made_texts(1500), *ODD, "<s>x</s><unk>", "﻿mark"]
    rows, docs = documents(spark, texts)
    encoded = pieces.with_piece_ids(docs, path)
    found = encoded.select("*", pieces.text_of(F.col("ids"), path).alias("text")).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        wanted = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids == wanted and r.agrees and r.text == library.decode(wanted)
    assert pieces.with_piece_ids(docs.limit(0), path).count() == 0


def test_any_ids_decode_as_in_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_MODEL), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    rng = random.Random(1)
    for _ in range(3000):
        ids = [rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(rng.randint(0, 6))]
        assert codec.decode(ids) == codec.library.decode(ids), ids


def plain_manifest(rows):
    """Digests, roots and sibling lists of (doc_id, source, lang, n_chars, text) rows, level by level."""
    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def tree(nodes):
        """Root of a list of digests, and for each its siblings on the way up."""
        at, proofs = list(range(len(nodes))), [[] for _ in nodes]
        while len(nodes) > 1:
            for i, place in enumerate(at):
                proofs[i] += [nodes[k] for k in (place - place % 2, place - place % 2 + 1)
                              if k != place and k < len(nodes)]
            nodes = [digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
            at = [place // 2 for place in at]
        return nodes[0], proofs

    groups = {}
    for row in rows:
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append((row[0], leaf(row)))
    names = sorted(groups)
    below = {name: tree([d for _, d in sorted(groups[name])]) for name in names}
    root, above = tree([below[name][0] for name in names])
    return [(doc_id, d, below[name][0], root, digest("".join(own + above[k])))
            for k, name in enumerate(names)
            for (doc_id, d), own in zip(sorted(groups[name]), below[name][1], strict=True)]


@pytest.mark.parametrize("n, langs", [(1, ("en",)), (2, ("en",)), (9, ("a", "b", "c", None, "")), (37, ("é", "z", "漢")),
                                      (5000, ("en", "en", "en", "de", None)), (2049, ("en",))])
def test_manifest_equals_plain_trees(spark, tmp_path, n, langs):
    rows, docs = documents(spark, [*made_texts(n - 1, n), None], langs)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(plain_manifest([*rows, rows[-1]]))
    for r in found:
        altered = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and rows[r.doc_id][3] is not None
        assert r.verified == (not altered) == (r.folded_root == r.root)


def test_manifest_of_an_empty_table(spark):
    assert manifest.with_proofs(spark.createDataFrame([], DOCS)).count() == 0
