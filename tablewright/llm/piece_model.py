"""The vocabulary of a SentencePiece model file."""

from __future__ import annotations

from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A model's normal pieces, with the whitespace marker replaced by a space, and each id's surface form.

    ``byte_ids`` is empty unless the model uses byte fallback for unknown characters. ``merges`` is true
    for a BPE model, whose scores are merge ranks, and false for a unigram model, whose scores are additive.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool
    adds_space: bool
    normalizer: SentencePieceProcessor

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model that has no user-defined symbols. Executors do not need the file."""
        model = SentencePieceProcessor(model_file=str(path))
        ids, byte_ids, surfaces = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes([int(piece.strip("<>"), 16)]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = piece_id
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        # BPE merge ranks are integers, whereas unigram log probabilities are not.
        is_bpe = all(score.is_integer() for score in scores.values())
        adds_space = model.normalize("a").startswith(SPACE_MARK)
        return cls(
            ids, scores, surfaces, byte_ids, model.unk_id(), is_bpe, adds_space, model
        )

    def marked(self, text: bytes) -> bytes:
        """Apply the model's normalization rules and replace each whitespace marker with a space."""
        return (
            self.normalizer.normalize(text).replace(SPACE_MARK.encode(), b" ")
            if text
            else b""
        )

    def ids_of(self, piece: str) -> list[int]:
        """Return a piece's id, falling back to byte ids or the unknown id for an out-of-vocabulary character."""
        if piece in self.ids:
            return [self.ids[piece]]
        return (
            [self.byte_ids[byte] for byte in piece.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )
