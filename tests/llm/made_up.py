"""Made-up text for tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "sun", "be", "dro", "vi", "na", "po", "ri", "shu"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))
