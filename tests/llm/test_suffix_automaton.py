import random

from firmlake.llm.suffix_automaton import SuffixAutomaton


def longest_known_suffix(text: str, corpus: list[str]) -> int:
    return max(
        length
        for length in range(len(text) + 1)
        if any(text[len(text) - length :] in doc for doc in ["", *corpus])
    )


def test_matching_statistics_match_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        *corpus, query = (
            "".join(rng.choices("aabc", k=rng.randrange(14))) for _ in range(5)
        )
        automaton = SuffixAutomaton()
        for i, text in enumerate(corpus):
            match_lengths = [
                longest_known_suffix(text[: end + 1], [*corpus[:i], text[:end]])
                for end in range(len(text))
            ]
            assert automaton.add(text) == match_lengths
        expected = [
            longest_known_suffix(query[: end + 1], corpus) for end in range(len(query))
        ]
        assert [length for _, length in automaton.walk(query)] == expected
        assert len(automaton.edges) <= 2 * sum(map(len, corpus)) + 1
