import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from caseloom.llm.words import hash_words

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "É",
        "é",
        "7",
        "語",
        "の",
        "eighteen",
        " ",
        "\n",
        ".",
        "_",
        "\xa0",
        "—",
        "。",
    ]
)


@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join)), st.booleans())
def test_hashes_match_if_and_only_if_words_match(texts, keep_punctuation):
    words_per_text = [
        re.findall(r"[^ \n]+" if keep_punctuation else r"語|[^\W_語]+", text.lower())
        for text in texts
    ]
    hashes = hash_words(pa.array(["skipped", *texts])[1:], keep_punctuation)
    assert hashes.lengths.tolist() == [len(words) for words in words_per_text]
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(all_words))
        == len(set(hashes.values))
        == len(set(zip(all_words, hashes.values)))
    )
