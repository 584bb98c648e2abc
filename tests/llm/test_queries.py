"""Jobs over a folder of corpus tables against plain Python, column by column."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from punchclock.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def rows_of(df, columns):
    return sorted(tuple(r[c] for c in columns.split()) for r in df.collect())


def test_round_trip_digests(spark, odd, texts):
    tokenizer, want = library("byte_bpe_50k.json"), []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    assert rows_of(queries.token_round_trip(spark, odd), "doc_id n_tokens ids_sha256 decoded_sha256") == sorted(want)


def test_archive_and_packing(spark, odd, texts):
    tokenizer, start, index, pieces = library("word_bpe_49k.json"), 0, [], []
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        index.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
        cuts = [ids[at : at + 4096] for at in range(0, len(ids), 4096)]
        pieces += [(doc_id, n, 4096 * n, len(cut), crc(cut)) for n, cut in enumerate(cuts)]
    assert rows_of(queries.token_archive_index(spark, odd), "doc_id start n_tokens ids_crc32") == index
    packed = queries.packed_documents(spark, odd)
    assert rows_of(packed, "doc_id piece start length ids_crc32") == pieces


def test_repetition_counts(spark, odd, texts):
    want = []
    for doc_id, text in texts.items():
        words, seen, again = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            again += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    verdicts = queries.repetition_verdicts(spark, odd)
    assert rows_of(verdicts, columns) == sorted(want)
    assert verdicts.filter("base_failed and kept").count() == 0


def test_near_duplicate_groups(spark, odd, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ids, prints = sorted(texts), []
    for doc_id in ids:
        words = WORD.findall(texts[doc_id].translate(lower))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(ids)))
    near = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4] for p in prints]
    for first in range(len(ids)):
        waiting = [first] if group[first] == first else []
        while waiting:
            fresh = [j for j in near[waiting.pop()] if group[j] > first]
            for j in fresh:
                group[j] = first
            waiting += fresh
    want = [(i, f"{p:016x}", ids[g]) for i, p, g in zip(ids, prints, group)]
    assert rows_of(queries.near_duplicate_groups(spark, odd), "doc_id fingerprint component_id") == want
