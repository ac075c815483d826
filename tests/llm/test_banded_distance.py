import random

import numpy as np
import pytest

from tillbook.llm import banded_distance
from tillbook.llm.banded_distance import (
    MAX_BANDED_LENGTH,
    ALPHABET_SIZE,
    BandedDistances,
)
from tillbook.llm.edit_distance import edit_distance


def make_edited_pairs(
    alphabet: str,
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Generate random lines and edited copies. Return the lines, left and right indices, and edit distances."""
    rng, lines = random.Random(0), []
    for length in [*range(1, 200), *range(200, 1200, 13)] * 3:
        chars = rng.choices(alphabet, k=length)
        lines.append("".join(chars))
        for i in rng.sample(range(length), length // rng.choice([1, 3, 8, 40])):
            chars[i] = "".join(rng.choices(alphabet, k=rng.randrange(3)))
        chars.insert(
            rng.choice([0, length // 2, length]),
            alphabet[0] * rng.choice([1, 1, 70, 150]),
        )
        lines.append("".join(chars[rng.choice([0, 0, length // 3]) :]) or alphabet[0])
    left = np.arange(0, len(lines), 2)
    return (
        lines,
        left,
        left + 1,
        np.array([edit_distance(lines[n], lines[n + 1]) for n in left]),
    )


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é日\0𝔘"])
def test_within_matches_exact_edit_distance(alphabet, monkeypatch):
    monkeypatch.setattr(banded_distance, "STEP_COST", 0)
    monkeypatch.setattr(banded_distance, "BLOCKS_AT_ONCE", 2000)
    lines, left, right, distances = make_edited_pairs(alphabet)
    for max_edits in (distances, distances - 1, distances // 2, distances + 100):
        matched, undecided = BandedDistances(lines).within(left, right, max_edits)
        assert not undecided.any()
        assert matched.tolist() == (distances <= max_edits).tolist()


def test_character_code_collisions_do_not_misclassify_pairs():
    lines, left, right, distances = make_edited_pairs(
        "".join(map(chr, range(0x4E00, 0x4E00 + 4 * ALPHABET_SIZE)))
    )
    banded = BandedDistances(lines)
    assert np.logical_or(*banded.within(left, right, distances)).all()
    assert not banded.within(left, right, distances - 1)[0].any()


def test_long_and_empty_lines_are_left_undecided():
    banded = BandedDistances(
        ["a" * (MAX_BANDED_LENGTH + 1), "b" * (MAX_BANDED_LENGTH + 1), "", "ab"]
    )
    matched, undecided = banded.within(
        np.array([0, 0, 2]), np.array([1, 3, 3]), np.array([5, 5, 5])
    )
    assert undecided.all() and not matched.any()
