"""Stop words: function words that are common in natural-language text."""

from collections.abc import Sequence

# The most frequent words in English, French, German and Spanish.
_BY_LANGUAGE = {
    "en": "a and are as at be by for from have in is it not of on or that the this to was with",
    "fr": "au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une à",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich sie und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}

STOP_WORDS = tuple(
    sorted({word for line in _BY_LANGUAGE.values() for word in line.split()})
)


def with_capitalized_variants(words: Sequence[str]) -> list[str]:
    """Return the words and their capitalized forms, deduplicated and sorted."""
    return sorted({*words, *(word.capitalize() for word in words)})
