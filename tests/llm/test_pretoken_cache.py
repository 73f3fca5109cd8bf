import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quaydesk.llm.pretoken_cache import CACHED_BYTES, CACHED_IDS, PretokenCache

# Cover sizes around the cache slot limits, and suffixes that would collide if keys were truncated or padded.
pretokens = st.builds(
    lambda fill_byte, size, suffix: fill_byte * size + suffix,
    st.sampled_from([b"a", b" "]),
    st.sampled_from(
        [0, 1, CACHED_IDS - 1, CACHED_IDS, CACHED_BYTES - 1, CACHED_BYTES, 256]
    ),
    st.sampled_from([b"", b"\x00", b"b", b"c", b"bc"]),
)


def letters(column):
    """Fake tokenizer that uses the value of each non-space byte as its token ID."""
    words = [word.replace(b" ", b"") for word in column.to_pylist()]
    return np.array(list(b"".join(words)), np.uint32), np.array(
        list(map(len, words)), np.int64
    )


@settings(deadline=None)
@given(st.lists(st.lists(pretokens), max_size=5), st.sampled_from([1, 2, 1024]))
def test_token_ids_match_tokenizer_regardless_of_cache_state(columns, n_slots):
    cache = PretokenCache(n_slots)
    for column in (pa.array(column, pa.binary()) for column in columns * 2):
        (ids, offsets), (expected_ids, expected_counts) = cache.encode(
            column, letters
        ), letters(column)
        assert (ids.tolist(), np.diff(offsets).tolist()) == (
            expected_ids.tolist(),
            expected_counts.tolist(),
        )


def test_tokenizes_only_uncached_and_oversized_pretokens():
    def spy_tokenizer(column):
        calls.append(column.to_pylist())
        return letters(column)

    cache = PretokenCache()
    calls = []
    too_many_ids = b"a" * (CACHED_IDS + 1)
    too_many_bytes = b" " * (CACHED_BYTES + 1)
    cache.encode(
        pa.array([b" word", b" ", too_many_ids, too_many_bytes]), spy_tokenizer
    )
    cache.encode(
        pa.array([b" word", b" ", too_many_ids, too_many_bytes, b"new"]), spy_tokenizer
    )
    assert calls[1] == [too_many_ids, too_many_bytes, b"new"]
