"""Invented sentences for the tests."""

from __future__ import annotations

import random


def sentence(seed: int, letters: str = "aeioulnrstdmhb", count: int = 25) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 9))) for _ in range(count)) + "."


def noisy(seed: int) -> str:
    """A good line between lines of symbols or capitals."""
    broken = sentence(seed).upper().replace(" ", "!! ") if seed % 2 else sentence(seed).replace(" ", " | ")
    return "\n".join([sentence(seed + 1, count=8), broken, broken])
