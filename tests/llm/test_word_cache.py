from shoal.llm.word_cache import WordCache


def test_words_are_kept_from_their_second_time_on():
    cache = WordCache()
    for word in ("red", "blue", "red"):
        cache.add(word, len(word))
    assert cache.known == {"red": 3}


def test_memory_stays_bounded_and_early_words_stay():
    cache = WordCache(most_bytes=20_000, marks=1 << 12)
    for _ in range(3):
        for i in range(5000):
            cache.add(f"word{i}", b"12345678")
    assert 0 < len(cache.known) <= 20_000 // 110
    assert cache.room >= 0


def test_only_words_that_are_not_kept_are_looked_for():
    cache, looked_for = WordCache(), []

    def find(words):
        looked_for.append(sorted(words))
        return {word: word.upper().encode() for word in words}

    texts = [["a", "b", "a"], [], ["b", "c"]]
    assert [cache.join(texts, find) for _ in range(3)] == [[b"ABA", b"", b"BC"]] * 3
    assert looked_for == [["a", "b", "c"], ["a", "b", "c"], []]
