"""Test that freed worker memory is returned to the operating system."""

import mmap
import platform
from pathlib import Path

import numpy as np
import pytest

from waypost.llm.memory import release_memory


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc's heap is trimmed"
)
def test_release_memory_trims_fragmented_heap():
    arrays = [np.ones(100_000, np.uint8) for _ in range(1000)]
    arrays = arrays[49::50]
    rss_before = resident_bytes()
    release_memory()
    assert resident_bytes() < rss_before - 50_000_000
    assert all(array.all() for array in arrays)
