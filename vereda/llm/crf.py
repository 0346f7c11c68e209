"""A linear-chain conditional random field (CRF) over BIO span tags.

Tag 0 is the outside tag (O). Each span type has an odd begin tag (B) for its first character, and uses the next
even tag as its inside tag (I). Every sequence is implicitly preceded and followed by the outside tag.

Scores are indexed by (position, tag, sequence). Positions where ``mask`` is false are padding and are tagged outside.
"""

import numpy as np

OUTSIDE_TAG = 0


def begin_tag(span_type: np.ndarray | int) -> np.ndarray | int:
    return 2 * span_type + 1


def build_transition_mask(num_tags: int) -> np.ndarray:
    """Return an additive mask indexed by (tag, next tag): ``-inf`` for invalid BIO transitions and 0 otherwise."""
    from_tag, to_tag = np.ogrid[:num_tags, :num_tags]
    allowed = (
        (to_tag == OUTSIDE_TAG)
        | (to_tag % 2 == 1)
        | (from_tag == to_tag)
        | (from_tag == to_tag - 1)
    )
    return np.where(allowed, 0, -np.inf).astype(np.float32)


def _relative_scores(scores: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return scores relative to the outside tag, with span tags set to ``-inf`` at padded positions."""
    relative = scores - scores[:, :1]
    relative[:, 1:] += np.where(mask, 0, -np.inf).astype(scores.dtype)[:, None]
    return relative


def losses_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sequence's negative log-likelihood, and the gradients of their sum w.r.t. scores and transitions."""
    seq_len, num_tags, batch_size = scores.shape
    outside_one_hot = np.broadcast_to(
        np.arange(num_tags)[:, None] == OUTSIDE_TAG, (1, num_tags, batch_size)
    )
    scores = _relative_scores(scores, mask).astype(np.float64)
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.concatenate([np.exp(scores - max_scores), outside_one_hot])
    exp_transitions = np.exp(transitions.astype(np.float64))

    alpha = np.empty((seq_len + 2, num_tags, batch_size))
    scales = np.empty((seq_len + 1, 1, batch_size))
    alpha[0] = outside_one_hot
    for step in range(seq_len + 1):
        unscaled_alpha = exp_transitions.T @ alpha[step] * exp_scores[step]
        scales[step] = unscaled_alpha.sum(axis=0)
        alpha[step + 1] = unscaled_alpha / scales[step]
    beta = exp_scores / scales
    for step in reversed(range(seq_len)):
        beta[step] *= exp_transitions @ beta[step + 1]

    gold_path = np.pad(tags, ((1, 1), (0, 0)), constant_values=OUTSIDE_TAG).astype(
        np.intp
    )
    transition_counts = np.bincount(
        (gold_path[:-1] * num_tags + gold_path[1:]).ravel(),
        minlength=num_tags * num_tags,
    ).reshape(num_tags, num_tags)
    gold_one_hot = tags[:, None] == np.arange(num_tags)[:, None]
    gold_scores = np.where(gold_one_hot, scores, 0).sum(axis=(0, 1)) + transitions[
        gold_path[:-1], gold_path[1:]
    ].sum(axis=0)
    grad_scores = (exp_transitions.T @ alpha[:seq_len]) * beta[:seq_len] - gold_one_hot
    grad_transitions = (
        exp_transitions * (alpha[:-1] @ beta.swapaxes(1, 2)).sum(axis=0)
        - transition_counts
    )
    return (
        np.log(scales).sum(axis=(0, 1)) + max_scores.sum(axis=(0, 1)) - gold_scores,
        grad_scores,
        grad_transitions,
    )


def _may_contain_spans(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Flag sequences in which any single span, given its best incoming transition, outscores the all-outside path.

    A path's gain is the sum of its spans' gains, so if no such span exists, the all-outside path is optimal.
    """
    begin_tags = np.arange(1, len(transitions), 2)[:, None]
    inside_tags = np.arange(2, len(transitions), 2)[:, None]
    entry_scores = (transitions - transitions[:, :1]).max(axis=0)
    exit_scores = transitions[:, OUTSIDE_TAG]
    outside_scores = np.where(mask, scores[:, OUTSIDE_TAG], np.inf)[:, None]
    begin_scores = scores[:, 1::2] - outside_scores
    inside_scores = scores[:, 2::2] - outside_scores
    inside_scores += transitions[inside_tags, inside_tags]
    inside_scores[0] = -np.inf
    single_char_scores = (
        begin_scores.max(axis=0) + entry_scores[begin_tags] + exit_scores[begin_tags]
    )
    begin_scores += (
        entry_scores[begin_tags]
        + transitions[begin_tags, inside_tags]
        - transitions[inside_tags, inside_tags]
    )
    for step in range(1, len(scores)):
        inside_scores[step] += np.maximum(
            begin_scores[step - 1], inside_scores[step - 1]
        )
    return (
        np.maximum(
            single_char_scores, inside_scores.max(axis=0) + exit_scores[inside_tags]
        )
        > 0
    ).any(axis=0)


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag paths, indexed by (position, sequence). Ties resolve to the lower tag."""
    relative_transitions = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    tags = np.full(mask.shape, OUTSIDE_TAG, np.uint8)
    if len(
        candidates := np.flatnonzero(
            _may_contain_spans(scores, relative_transitions, mask)
        )
    ):
        best_scores = _relative_scores(scores[:, :, candidates], mask[:, candidates])
        next_tags = tags[-1, candidates]
        best_scores[0] += relative_transitions[OUTSIDE_TAG, :, None]
        for step in range(1, len(best_scores)):
            best_scores[step] += (
                best_scores[step - 1, :, None] + relative_transitions[:, :, None]
            ).max(axis=0)
        for step in reversed(range(len(best_scores))):
            tags[step, candidates] = next_tags = (
                best_scores[step] + relative_transitions[:, next_tags]
            ).argmax(axis=0)
    return tags


def tags_to_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the type, start position and inclusive end position of each span in a valid BIO tag sequence."""
    starts = np.flatnonzero(tags % 2 == 1)
    next_is_inside = np.append((tags[1:] != OUTSIDE_TAG) & (tags[1:] % 2 == 0), False)
    return (
        tags[starts] // 2,
        starts,
        np.flatnonzero((tags != OUTSIDE_TAG) & ~next_is_inside[: len(tags)]),
    )
