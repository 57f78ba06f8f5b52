"""Brute-force reference implementations that share no code with the operators under test."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lowercase_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def get_ngrams(tokens: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[i : i + ngram_size]) for i in range(len(tokens) - ngram_size + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def encode_text(text: str, name: str = "word_bpe_49k.json") -> list[int]:
    return [*tokenizer(name).encode(text, add_special_tokens=False).ids, 1]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def compute_text_statistics(text: str) -> dict:
    words = split_words(text)
    ngrams = get_ngrams(words, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def find_near_duplicates(texts: dict[int, str], shingle_size: int) -> dict[int, dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lowercase_ascii(text))
        shingles[doc_id] = (
            set(get_ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations([doc_id for doc_id in texts if shingles[doc_id]], 2):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: {
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(component),
            "kept": doc_id == min(component),
        }
        for doc_id, component in components.items()
    }


def remove_repeated_spans(
    texts: dict[int, str], ngram_size: int
) -> dict[int, list[str]]:
    seen_ngrams, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start, ngram in enumerate(get_ngrams(words, ngram_size)):
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + ngram_size))
            seen_ngrams.add(ngram)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained_words


def compute_unigram_scores(texts: dict[int, str]) -> dict[int, dict]:
    tokens_by_id = {
        doc_id: [*split_words(lowercase_ascii(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in texts
        if assign_fold(doc_id, 5) != 1
        for token in tokens_by_id[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return {
        doc_id: {
            "held_out": assign_fold(doc_id, 5) == 1,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, tokens in tokens_by_id.items()
    }


def find_pattern_spans(text: str) -> list[str]:
    keyword_pattern = "[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"
    keyword_pattern += "|[aA][pP][iI]_?[kK][eE][yY]"
    rules = [
        (
            "assign",
            rf"""(?:{keyword_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]
