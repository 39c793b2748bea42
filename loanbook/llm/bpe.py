"""What token counts and packing share about byte-level BPE vocabularies.

A byte-level BPE first splits a text into pieces and then merges inside each
piece.  No piece spans the start of a run of white space, so a text may be cut
there and every chunk encoded on its own.  Chunks repeat across a corpus,
which makes a per-worker cache of their encodings worth keeping.
"""

from __future__ import annotations

import json
import re
import unicodedata

import regex
import tiktoken
from tokenizers import Tokenizer

# Unicode's White_Space characters, which is what \s means to the tokenizers.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern of byte-level BPE vocabularies, with \s written out.
PIECE = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
_CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_RUN = re.compile(f"[{WHITE}] ")


def chunks(text: str) -> list[str]:
    """The chunks of ``text`` in order; joined, they give the text again.

    Ordinary prose, where a single space never follows other white space, is
    cut by ``str.split``; anything else goes through the general pattern.
    """
    if _RUN.search(text) or text[-1:] == " ":
        return _CHUNK.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + c for c in rest]] if first else [" " + c for c in rest]


def byte_names() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte:
    itself where printable in Latin-1, else the next free one from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def fast_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The tokenizer file's vocabulary as a tiktoken encoding, which gives the
    same ids several times faster.  That holds where ids ascend in the order
    of the merges, which is checked."""
    spec = json.loads(tokenizer_json)
    vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("token ids do not follow the order of the merges")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = byte_names()
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=PIECE,
        mergeable_ranks={bytes(names[c] for c in token): i for token, i in vocab.items() if token not in special},
        special_tokens=special,
    )


WORD_PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
ASCII_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
END, END_MARK = "</w>", "\0"


class WordEncoding:
    """Ids of text between white space under a tokenizer file that lower-cases,
    drops white space and marks the ends of words.

    The vocabulary runs in tiktoken, with a byte for the end mark, which is
    several times faster than the file's own library.  Text that holds this
    byte or may hold a special token goes to that library.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        special = {t["content"] for t in spec["added_tokens"]}
        self.special = {t[0] for t in special} | {END_MARK}
        self.library = Tokenizer.from_str(tokenizer_json)
        names, ranks = byte_names(), {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith(END) and token != END
                body = bytes(names[c] for c in (token[: -len(END)] if ends else token))
                ranks[body + END_MARK.encode() * ends] = i
        self.fast = tiktoken.Encoding(
            "words", pat_str=f"[^{END_MARK}]+{END_MARK}", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return self.fast.encode_ordinary(word.lower() + END_MARK)
        if not self.special.isdisjoint(word):
            return self.library.encode(word, add_special_tokens=False).ids
        if word.isascii():
            pieces = ASCII_PIECE.findall(word.lower())
        else:  # character by character, as lower case may depend on neighbours
            pieces = WORD_PIECE.findall("".join(map(str.lower, unicodedata.normalize("NFC", word))))
        return self.fast.encode_ordinary(END_MARK.join(pieces) + END_MARK)
