"""A unigram lexicon of SentencePiece pieces and its best-path search.

A text is written with ``▁`` for each blank and one more in front. A path cuts it into
pieces; the best path has the highest sum of scores. Among equal sums at one end
position, the piece that begins first (the longest) wins, as in SentencePiece. Scores are
whole numbers here, so sums are exact at any length. A character that no piece covers
costs ``PENALTY`` more than the worst piece and is written as its UTF-8 bytes.

A file trained as BPE has the pieces' ranks where a unigram model has the logarithms of
their probabilities. These then follow from the ranks by Zipf's law.
"""

from __future__ import annotations

import functools
import math
import re
import struct

from sentencepiece import SentencePieceProcessor

BLANK = "▁"
PENALTY = 10
NONE = -(1 << 62)  # score of a position that no path reaches
SCALE = 1 << 10    # scores are kept in these fractions of one


def log_probabilities(scores: dict[str, float]) -> dict[str, float]:
    """The scores as they are, or by Zipf's law where they are whole numbers, and so ranks."""
    if not all(score == int(score) for score in scores.values()):
        return scores
    whole = math.log(sum(1 / rank for rank in range(1, len(scores) + 1)))
    ranked = sorted(scores, key=scores.__getitem__, reverse=True)
    return {piece: -math.log(rank) - whole for rank, piece in enumerate(ranked, 1)}


def model_file(pieces: list[tuple[str, float, int]]) -> bytes:
    """A unigram model of pieces, scores and types in SentencePiece's format, for texts in written form."""
    def field(number: int, value: bytes) -> bytes:
        size = len(value)
        return bytes([number << 3 | 2, *([size] if size < 128 else [size & 127 | 128, size >> 7])]) + value

    listed = (field(1, field(1, piece.encode()) + b"\x15" + struct.pack("<f", score) + bytes([3 << 3, kind]))
              for piece, score, kind in pieces)
    trainer = bytes([3 << 3, 1, 0x98, 2, 1])  # unigram; characters that no piece covers as bytes
    normalizer = bytes([3 << 3, 0, 4 << 3, 0, 5 << 3, 0])  # no blank in front, all blanks kept, none rewritten
    return b"".join(listed) + field(2, trainer) + field(3, normalizer)


class Lexicon:
    """Pieces with scores, from the bytes of a ``.model`` file, whatever its own algorithm."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.unknown = sp.unk_id()
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        self.ids = {sp.id_to_piece(i): i for i in ids
                    if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        known = log_probabilities({p: sp.get_score(i) for p, i in self.ids.items()})
        self.scores = {p: round(score * SCALE) for p, score in known.items()}
        self.unknown_score = min(self.scores.values()) - PENALTY * SCALE
        self.longest = max(map(len, self.ids))
        # None: a beginning of pieces that is no piece itself.
        self.trie = {p[:n]: None for p in self.ids for n in range(1, len(p))} | self.scores
        self.surface = [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
                        else p.replace(BLANK, " ").encode() for i in ids for p in [sp.id_to_piece(i)]]
        kinds = [2 if sp.is_unknown(i) else 3 if sp.is_control(i) else 6 if sp.is_byte(i) else 5 if sp.is_unused(i) else 1
                 for i in ids]
        self.library = SentencePieceProcessor(model_proto=model_file(
            [(p, self.scores.get(p, 0) / SCALE, kind) for i, kind in zip(ids, kinds, strict=True) for p in [sp.id_to_piece(i)]]))
        # Pieces hold blanks only in front and no line breaks, so no piece spans two of these words.
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.ids):
            raise ValueError("pieces that span words are not supported")

    words = staticmethod(re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+").findall)

    @staticmethod
    def written(text: str) -> str:
        """The text as pieces spell it; an empty one stays empty."""
        return BLANK + text.replace(" ", BLANK) if text else ""

    def search(self, text: str, entering: list[int], size: int) -> tuple[list[int], list[int]]:
        """Best score of a path to each position, and where its last piece begins (-1: entered there).

        ``entering`` holds the scores with which paths from before enter the first positions.
        Pieces begin before ``size`` and may end behind it.
        """
        best = entering + [NONE] * (len(text) + 1 - len(entering))
        back = [-1] * len(best)
        trie, longest = self.trie, self.longest
        for start in range(size):
            here = best[start]
            if here == NONE:
                continue
            single = False
            for end in range(start + 1, min(start + longest, len(text)) + 1):
                score = trie.get(text[start:end], NONE)
                if score == NONE:
                    break
                if score is not None:
                    single = single or end == start + 1
                    if here + score > best[end]:
                        best[end], back[end] = here + score, start
            if not single and here + self.unknown_score > best[start + 1]:
                best[start + 1], back[start + 1] = here + self.unknown_score, start
        return best, back

    def path(self, text: str, back: list[int], end: int) -> tuple[list[int], int]:
        """Ids of the path that ends at ``end``, and the position at which it entered."""
        ids: list[int] = []
        while (start := back[end]) >= 0:
            piece = text[start:end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in reversed(piece.encode())]
            else:
                ids.append(self.unknown)
            end = start
        return ids[::-1], end

    def encode(self, text: str) -> list[int]:
        """Ids of the best path through a text in written form."""
        return self.path(text, self.search(text, [0], len(text))[1], len(text))[0]


@functools.lru_cache(maxsize=2)
def load(model: bytes) -> Lexicon:
    """The lexicon of a model file, kept for the tasks that the same process runs next."""
    return Lexicon(model)
