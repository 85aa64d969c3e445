"""Token files: round trips against the tokenizer library, reads of single documents, damage."""

import glob

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from stratoflow.llm import token_files
from stratoflow.llm.pretokens import tokenizer_file
from stratoflow.llm.token_files import TokenFile, read_token_files, write_token_files

MODEL = "byte_bpe_50k.json"
SCHEMA = "doc_id long, text string, ids string, start int"
TEXTS = {None: "no key", 9: "word " * 60000, 3: None, -4: "", 5: "naïve 中文 😀", 7: "a <|endoftext|> b", **{i: f"text {i}\n" * i for i in range(20, 400)}}


def stored(spark, folder, **options):
    rows = [(key, text, "old", 1) for key, text in TEXTS.items()] + [(5, TEXTS[5], "twice", 2)]
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(4), folder, tokenizer_file(MODEL), **options)
    tokenizer, at, wanted = Tokenizer.from_file(tokenizer_file(MODEL)), 0, []
    for key, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((key, at, len(ids), np.array(ids, "<u4").tobytes()))
        at += len(ids)
    return wanted


@pytest.mark.parametrize("task_bytes, file_tokens", [(32 << 20, 8 << 20), (50_000, 3000)])
def test_every_document_comes_back_in_key_order(spark, tmp_path, monkeypatch, task_bytes, file_tokens):
    monkeypatch.setattr(token_files, "TASK_BYTES", task_bytes)
    wanted = stored(spark, f"{tmp_path}/tokens", file_tokens=file_tokens)
    found = sorted(map(tuple, read_token_files(spark, f"{tmp_path}/tokens").collect()), key=lambda r: r[1])
    assert [(k, s, n, bytes(ids)) for k, s, n, ids in found] == wanted
    one = read_token_files(spark, f"{tmp_path}/tokens", keys=[9, 300, 1000]).collect()
    assert sorted((k, s, n, bytes(ids)) for k, s, n, ids in one) == sorted(w for w in wanted if w[0] in (9, 300))


def test_files_are_plain_zstandard_and_only_asked_frames_are_read(spark, tmp_path):
    wanted = stored(spark, f"{tmp_path}/tokens")
    (path,) = glob.glob(f"{tmp_path}/tokens/part-*")
    content = open(path, "rb").read()
    with zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True) as stream:
        assert stream.read() == b"".join(w[3] for w in wanted)
    file = TokenFile(memoryview(content))
    assert len(file.places) > 4
    damaged = bytearray(content)
    damaged[file.places[1] - 6] ^= 255
    file = TokenFile(memoryview(bytes(damaged)))
    last = len(wanted) - 1
    assert file.ids(last) == wanted[last][3]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        file.ids(0)
    with pytest.raises(ValueError):
        TokenFile(memoryview(content[:-1]))


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], SCHEMA), f"{tmp_path}/tokens", tokenizer_file(MODEL))
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
