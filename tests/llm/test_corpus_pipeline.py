"""The corpus pipeline from a folder of documents to sequences from which the cleaned texts can be read again."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_key string"  # the last is no usual column


def prose(seed, sentences):
    """Made-up sentences of made-up words."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice(["th", "er", "on", "an", "re", "st", "li"]) for _ in range(r.randint(1, 4)))
    return " ".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(sentences))


@pytest.fixture()
def run(spark, tmp_path):
    def apply(rows):
        spark.createDataFrame([(i, t, "xx", None, None, "k") for i, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        return corpus_pipeline.run(spark, str(tmp_path)).collect()
    return apply


def test_cleaned_documents_can_be_read_from_the_sequences(run):
    shared, own = prose(0, 8), prose(1, 30)
    texts = {
        1: own, 2: own, 3: None, 4: "", 5: "12 34",
        6: shared + " " + prose(2, 20), 7: prose(3, 20) + " " + shared, 8: shared,
        9: prose(4, 10) + "\nuser=maria\npassword=hunter2\n" + prose(5, 400),  # made up for the test
    }
    pieces, sequences = defaultdict(list), defaultdict(int)
    for row in run(texts.items()):
        assert row.length == len(row.ids)
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id] += row.length
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    clean = {}
    for document, rows in pieces.items():
        ids = [i for r in sorted(rows, key=lambda r: r.start) for i in r.ids]
        assert ids[-1] == 1 and len(ids) == rows[0].doc_tokens
        clean[document] = ids[:-1]

    def ids(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    assert sorted(clean) == [1, 6, 7, 9] and max(sequences.values()) <= 2048
    assert clean[1] == ids(own) and clean[6] == ids(texts[6]) and clean[7] == ids(prose(3, 20) + " ")
    assert clean[9] == ids(texts[9].replace("user=maria", "[SECRET]").replace("password=hunter2", "[SECRET]"))


def test_an_empty_table_gives_no_sequences(run):
    assert run([]) == []
