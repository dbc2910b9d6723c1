"""Packing and token files against one-by-one encoding with the tokenizer itself."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.llm import tokens
from playmart.llm.packing import pack_by_binary_length, write_length_buckets
from playmart.sources.storage import shared_folder
from playmart.llm.token_blocks import pack_bits, read_id_range, read_token_documents, unpack_bits, write_token_blocks
from tests.llm.conftest import ODD_TEXTS, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_ids_stay_right_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 20)
    texts = [*ODD_TEXTS, "a <|endoftext|>  b", "don't I'LL we've  x\n\n y", "½ x² ２ ʰ 日本語 12,345.67 %%% $$", *(prose(k, 40) for k in range(30))]
    ready = tokens.TextEncoder(tokens.tokenizer_definition(PATH))
    for _ in range(2):
        for text in texts:
            assert ready.encode([text])[0] + bytes(4) == encoded(text)


@pytest.fixture(scope="module")
def expected(odd_docs):
    return Counter((r.doc_id, encoded(r.text)) for r in odd_docs.select("doc_id", "text").collect())


def test_pieces_rebuild_every_document(odd_docs, expected):
    rows = pack_by_binary_length(odd_docs, PATH).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.offset == 0 and len(r.ids) == 4 * r.length and r.length <= 1024 and r.length & (r.length - 1) == 0 for r in rows)
    assert [r.length for r in sorted(rows, key=lambda r: r.sequence_id)] == sorted(r.length for r in rows)
    whole, part = Counter(), defaultdict(list)
    for r in rows:
        part[r.doc_id, r.doc_tokens].append(r)
    for (doc_id, n), pieces in part.items():
        by_start = defaultdict(list)
        for p in pieces:
            by_start[p.start].append(p)
        assert sum(p.length for p in pieces) % n == 0
        if len(pieces) == len(by_start):
            whole[doc_id, b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start))] += 1
    assert whole and all(expected[k] for k in whole)
    assert sum(len(k[1]) * n for k, n in expected.items()) == sum(len(r.ids) for r in rows)


def test_length_must_be_power_of_two(odd_docs):
    with pytest.raises(ValueError):
        pack_by_binary_length(odd_docs, PATH, sequence_length=1000)


def test_buckets_by_length(spark, odd_docs):
    folder = shared_folder(spark)
    write_length_buckets(pack_by_binary_length(odd_docs.limit(5), PATH), folder)
    assert set(spark.read.parquet(folder).select("length").distinct().toPandas()["length"]) <= {1 << k for k in range(11)}


def test_token_files_round_trip(spark, odd_docs, expected):
    folder = shared_folder(spark)
    write_token_blocks(odd_docs, folder, PATH, ids_per_block=500)
    rows = sorted(read_token_documents(spark, folder).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.ids) for r in rows) == expected
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    every = b"".join(r.ids for r in rows)
    for start, count in ((0, 1), (499, 700), (len(every) // 4 - 3, 50)):
        assert read_id_range(spark, folder, start, count).tobytes() == every[start * 4 : (start + count) * 4]


def test_no_documents(spark, no_docs):
    folder = shared_folder(spark)
    write_token_blocks(no_docs, folder, PATH)
    assert read_token_documents(spark, folder).count() == 0
    assert pack_by_binary_length(no_docs, PATH).count() == 0


@pytest.mark.parametrize("width", (1, 5, 8, 11, 16, 17, 24, 31, 32))
def test_bits(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 301).astype("<u4")
    packed = pack_bits(ids, width)
    assert len(packed) == (301 * width + 7) // 8
    for start, count in ((0, 301), (7, 20), (300, 1), (5, 0)):
        assert (unpack_bits(packed, width, start, count) == ids[start : start + count]).all()
