"""Keyed permutations of any range of integers (Black and Rogaway, 2002)."""

import hashlib
import hmac
from collections.abc import Callable
from math import isqrt

ROUNDS = 10


class FeistelCipher:
    """A Feistel network with an HMAC-SHA-256 round function. Set ``inverse`` to decrypt."""

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        if len(key) < 16:
            raise ValueError("The key must have at least 16 bytes")
        self._key = key
        self._inverse = inverse

    def permute(
        self,
        value: int,
        size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute a value within the subset of ``range(size)`` that satisfies ``is_allowed``.

        Uses cycle walking: the network permutes a domain rounded up to a perfect square, and is
        reapplied until the result is valid. Each tweak selects an independent permutation.
        """
        if not (0 <= value < size and is_allowed(value)):
            raise ValueError("The value is outside the range that is permuted")
        modulus = isqrt(size - 1) + 1
        while True:
            value = self._network(value, modulus, f"{tweak}|{size}")
            if value < size and is_allowed(value):
                return value

    def _network(self, value: int, modulus: int, tweak: str) -> int:
        left, right = divmod(value, modulus)
        if self._inverse:
            for round_no in reversed(range(ROUNDS)):
                left, right = (
                    right - self._noise(f"{tweak}|{round_no}|{left}", modulus)
                ) % modulus, left
        else:
            for round_no in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(f"{tweak}|{round_no}|{right}", modulus))
                    % modulus,
                )
        return left * modulus + right

    def _noise(self, message: str, modulus: int) -> int:
        """Return a keyed pseudorandom integer wide enough to make modulo bias negligible."""
        seed = hmac.digest(self._key, message.encode(), "sha256")
        return int.from_bytes(
            hashlib.shake_128(seed).digest(modulus.bit_length() // 8 + 16)
        )
