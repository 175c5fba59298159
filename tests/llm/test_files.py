"""Token ids, packed sequences and archives: what is written comes back."""

import gzip
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokehouse.llm.encoder import encoder
from spokehouse.llm.packing import best_fit, cut_documents, empty_bins, pack
from spokehouse.llm.shared_files import new_folder
from spokehouse.llm.token_store import EliasFano, TokenFile, read_tokens, write_tokens
from spokehouse.llm import warc
from spokehouse.llm.warc import read_archives, write_archives

TEXTS = [None, "", "  \n", "Don't 's 'sample ''s it'll've12's", "ÉÀ×÷ß naïve", "日本語 🙂", "x<|endoftext|>y", "a\x1cb\x85c", "word " * 5000, "ΣΑΣ ½ ²"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_tokenizers_own(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, encoder(path).encode([t and t.encode() for t in TEXTS]), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], [1, 5, 5, 10**12], list(range(3000)), sorted(random.Random(2).choices(range(10**7), k=2000))])
def test_elias_fano_gives_back_every_value(values):
    code = EliasFano.encode(np.array(values, np.uint64))
    assert code.decode().tolist() == values
    assert [code[i] for i in range(0, len(values), 7)] == values[::7]


def test_stored_tokens_round_trip(spark, make_docs, vocabulary):
    rows = [(50 - 3 * i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (50, None)]
    files = write_tokens(make_docs(rows), new_folder(spark, "test"), vocabulary, end_id=1)
    got = sorted(read_tokens(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k or 0))
    at, plain, texts = 0, Tokenizer.from_file(vocabulary), dict(rows)
    for r in got:
        ids = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    first = TokenFile(files[0][0])
    assert [first.ids(i).tolist() for i in range(len(first.keys))] == [ids.tolist() for _, _, ids in first.documents(step=3)]


def test_packing_places_every_piece_once(spark, make_docs, vocabulary):
    pieces = cut_documents(make_docs([(i, t) for i, t in enumerate(TEXTS * 3)]), vocabulary, end_id=0, capacity=64)
    packed = pack(pieces, 64).collect()
    assert len(packed) == pieces.count() and max(r.length for r in packed) == 64
    sequences = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= -(-sum(r.length for r in packed) // 64) + 1


def test_local_search_empties_bins():
    # Best fit needs three bins of 10 here: 6+3, 5+4, 2; exchanging pieces fills two.
    lengths = [6, 5, 4, 3, 2]
    assert len(empty_bins([[0, 3], [1, 2], [4]], lengths, 10)) == 2
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(400)]
    bins = empty_bins(best_fit(lengths, 100), lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(400)) and all(sum(lengths[i] for i in b) <= 100 for b in bins)


def test_local_search_reaches_every_bin():
    # Best fit pairs 1040 with 544 and needs 1,100 bins; 1040+528+480 and 544+544+480+480 fill 900.
    lengths = [1040, 544, 528] * 600 + [480] * 1200
    start = best_fit(lengths, 2048)
    assert len(start) == 1100
    bins = empty_bins(start, lengths, 2048)
    assert len(bins) == 900
    assert sorted(i for b in bins for i in b) == list(range(len(lengths))) and all(sum(lengths[i] for i in b) <= 2048 for b in bins)


def test_local_search_leaves_no_step():
    rng = random.Random(7)
    lengths = [rng.randint(20, 45) for _ in range(400)]
    bins = empty_bins(best_fit(lengths, 100), lengths, 100)
    assert len(bins) > -(-sum(lengths) // 100)
    parts = [{0} | {sum(lengths[i] for i in c) for n in (1, 2) for c in itertools.combinations(b, n)} for b in bins]
    fills = [sum(lengths[i] for i in b) for b in bins]
    for a, b in itertools.permutations(range(len(bins)), 2):
        if fills[a] < 100 and fills[b] < 100:
            gains = [y - x for x in parts[a] for y in parts[b] if 0 < y - x <= 100 - fills[a]]
            assert all(d <= fills[b] - fills[a] for d in gains)


@pytest.mark.parametrize("split_bytes", [100, 1 << 20])
def test_archives_round_trip(spark, split_bytes):
    noise = "".join(map(chr, random.Random(4).choices(range(1, 0x2000), k=90_000)))
    rows = [(1, "http://a/1", "same"), (2, None, "same"), (2, None, "same"), (3, "http://a/3", None), (4, "x", ""), (5, "y", noise), (6, "z", "\r\n\r\nWARC/1.1"), (None, "n", "same")]
    folder = new_folder(spark, "test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = [(str(r.record_id), r.record_type, r.refers_to, r.payload) for r in read_archives(spark, folder, split_bytes).collect()]
    want = [("1", "revisit", 2, None), ("2", "response", None, "same"), ("2", "response", None, "same"), ("3", "revisit", 4, None), ("4", "response", None, ""), ("5", "response", None, noise), ("6", "response", None, "\r\n\r\nWARC/1.1"), ("None", "revisit", 2, None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_tables(spark, make_docs, vocabulary):
    none = make_docs([(1, "a")]).where("doc_id = 2")
    assert write_tokens(none, new_folder(spark, "test"), vocabulary, 1) == []
    assert pack(cut_documents(none, vocabulary, 0, 8), 8).count() == 0
    folder = new_folder(spark, "test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


def test_archives_are_read_once():
    class Counted:
        def __init__(self, data):
            self.data, self.read = data, 0

        def read_at(self, size, at):
            self.read += len(self.data[at : at + size])
            return self.data[at : at + size]

    rng = random.Random(2)
    records = [rng.randbytes(rng.choice([0, 10, 3000, 2 * warc.CHUNK])) for _ in range(300)]
    file = Counted(b"".join(gzip.compress(r) for r in records))
    member = warc._Member(file, 0)
    assert [b"".join(member.read()) for _ in records] == records
    assert member.at == file.read == len(file.data)
    with pytest.raises(EOFError):
        b"".join(member.read())
