"""Tests for trigram similarity matching. All names and codes are synthetic."""

from caseloom.operators.spelling import match_by_trigram_similarity, with_similarity_key
from tests.support import rows, get_shuffle_columns


def test_texts_with_identical_scores_share_similarity_key(table):
    names_df = table("name string", ["Stable"], ["it's ${odd}\\"])
    texts_df = table(
        "text string",
        ["ST-123"],
        ["ST-456"],
        ["ST-4567"],
        ["stabel"],
        ["it is odd"],
        [""],
    )
    keyed_df = with_similarity_key(texts_df, "text", names_df, "name")
    key_by_text = dict(rows(keyed_df, "text", "likeness_key"))
    assert (
        key_by_text["ST-123"] == key_by_text["ST-456"]
        and len(set(key_by_text.values())) == 5
    )

    key_matches_df = match_by_trigram_similarity(
        keyed_df.filter("text != 'ST-456'"), "text", names_df, "name", keep_text=False
    )
    text_matches = rows(
        match_by_trigram_similarity(texts_df, "text", names_df, "name"),
        "text",
        "name",
        "similarity",
    )
    assert set(rows(key_matches_df, "likeness_key", "name", "similarity")) == {
        (key_by_text[text], *rest) for text, *rest in text_matches
    }
    assert not any("text" in columns for columns in get_shuffle_columns(key_matches_df))
