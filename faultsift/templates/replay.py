"""Per-task logic of the similarity miner: replay one slice of a message group."""

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultsift.functions.text import WILDCARD

# Templates with their per-slice member and line counts, plus unassigned (``reported``) messages.
REPLAY_RESULT_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "slices": pa.int64(),
        "seq": pa.int64(),
        "text": pa.string(),
        "members": pa.int64(),
        "lines": pa.int64(),
        "reported": pa.bool_(),
    }
)

_BLANK = _UNPLACED = -1


def replay_slice(rows: pa.Table, similarity: float, max_reported: int) -> pa.Table:
    """Assign messages with the same token count to templates, in arrival order.

    Return the templates with their counts, plus the first ``max_reported`` unassigned messages.
    """
    grouped = rows.group_by(["seq", "text"], use_threads=False)
    messages = grouped.aggregate([("lines", "sum"), ("mover", "any")]).sort_by("seq")
    seqs = messages["seq"].to_numpy()
    lines = messages["lines_sum"].to_numpy()
    words = (
        pc.split_pattern(messages["text"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
    )
    codes = words.indices.to_numpy().reshape(len(seqs), -1)
    codes = np.where(codes == words.dictionary.index(WILDCARD).as_py(), _BLANK, codes)
    assignments, codes = _place(codes, messages["mover_any"].to_numpy(), similarity)

    is_counted = (assignments != _UNPLACED) & (lines > 0)
    member_counts = np.bincount(assignments[is_counted], minlength=len(seqs))
    line_counts = np.bincount(
        assignments[is_counted], lines[is_counted], len(seqs)
    ).astype(np.int64)
    output_rows = np.append(
        np.flatnonzero(member_counts),
        np.flatnonzero(assignments == _UNPLACED)[:max_reported],
    )
    columns = {
        **{
            name: pa.repeat(rows[name][0], len(output_rows))
            for name in ("group", "slices")
        },
        "seq": seqs[output_rows],
        "text": _decode_templates(codes[output_rows], words.dictionary),
        "members": member_counts[output_rows],
        "lines": line_counts[output_rows],
        "reported": assignments[output_rows] == _UNPLACED,
    }
    return pa.table(columns).cast(REPLAY_RESULT_SCHEMA)


def _place(
    codes: np.ndarray, can_update: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's template id, and the codes with seed rows replaced by their templates.

    A template's id is the index of its seed row, the row that created it. A row that would create
    or change a template stays unassigned unless its ``can_update`` flag is set.
    """
    length = codes.shape[1]
    index = _TemplateIndex(
        next(n for n in range(1, length + 1) if n / length >= similarity)
    )
    assignments = np.full(len(codes), _UNPLACED)
    for row, positional_tokens in enumerate(
        codes.astype(np.int64) * length + np.arange(length)
    ):
        tokens = positional_tokens.tolist()
        template_id, is_match = index.most_similar(tokens)
        if not is_match and can_update[row]:
            template_id = index.admit(
                row if template_id is None else template_id, tokens
            )
            is_match = True
        if is_match:
            assignments[row] = template_id
    template_codes = codes.copy()
    for seed_row, literals in index.literals.items():
        literal_positions = [token % length for token in literals]
        template_codes[seed_row] = _BLANK
        template_codes[seed_row, literal_positions] = codes[seed_row, literal_positions]
    return assignments, template_codes


class _TemplateIndex:
    """Templates keyed by seed row, with an inverted index from positional tokens to templates.

    A positional token encodes a word and its position as one integer. Wildcards are negative.
    """

    def __init__(self, needed: int) -> None:
        self._needed = needed
        self.literals: dict[int, set[int]] = {}
        self._holders: dict[int, set[int]] = {}
        self._answers: dict[tuple[int, ...], tuple[int | None, bool]] = {}

    def most_similar(self, tokens: list[int]) -> tuple[int | None, bool]:
        """Return the best template meeting the threshold, if any, and whether it matches as is."""
        indexed_tokens = tuple(filter(self._holders.__contains__, tokens))
        if indexed_tokens not in self._answers:
            self._answers[indexed_tokens] = self._search(indexed_tokens)
        return self._answers[indexed_tokens]

    def admit(self, template_id: int, tokens: list[int]) -> int:
        """Create the template, or generalize it with wildcards where it differs from ``tokens``."""
        self._answers.clear()
        if template_id not in self.literals:
            self.literals[template_id] = {token for token in tokens if token >= 0}
            for token in self.literals[template_id]:
                self._holders.setdefault(token, set()).add(template_id)
        for token in self.literals[template_id].difference(tokens):
            self.literals[template_id].remove(token)
            self._holders[token].remove(template_id)
            if not self._holders[token]:
                del self._holders[token]
        return template_id

    def _search(self, tokens: tuple[int, ...]) -> tuple[int | None, bool]:
        # Prefix filtering: a template with enough overlap must appear in one of the shorter posting
        # lists, so the longest lists (the most common words) are only probed for those candidates.
        postings = sorted(map(self._holders.get, tokens), key=len)
        prefix_size = max(len(postings) - self._needed + 1, 0)
        overlaps = Counter(chain.from_iterable(postings[:prefix_size]))
        overlaps.update(
            chain.from_iterable(map(set(overlaps).intersection, postings[prefix_size:]))
        )
        max_overlap = max(overlaps.values(), default=0)
        if max_overlap < self._needed:
            return None, False
        num_literals, template_id = min(
            (len(self.literals[candidate]), candidate)
            for candidate, n in overlaps.items()
            if n == max_overlap
        )
        return template_id, num_literals == max_overlap


def _decode_templates(templates: np.ndarray, vocabulary: pa.Array) -> pa.Array:
    codes = templates.ravel()
    words = (
        vocabulary.take(pa.array(codes, mask=codes < 0))
        .fill_null(WILDCARD)
        .cast(pa.string())
    )
    offsets = np.arange(0, len(codes) + 1, templates.shape[1])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
