"""Tests for rendering conversations from each participant's perspective. All chat turns are synthetic."""

from itertools import groupby

from chaintally.llm.chat import render_participant_views
from tests.ledgers import make_df
from tests.llm.corpora import SCHEMAS, with_conflicting_columns


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def collect_perspectives(df):
    """Map each (conversation, participant) to its full text and the target substrings selected by the mask spans."""
    rows = sorted(
        df.collect(), key=lambda row: (str(row.conv_id), row.participant, row.part)
    )
    perspectives = {}
    for key, parts in groupby(rows, lambda row: (row.conv_id, row.participant)):
        parts = list(parts)
        targets = [
            part.text[slice(*span)] for part in parts for span in part.mask_spans
        ]
        assert sum(part.n_target_chars for part in parts) == sum(map(len, targets))
        perspectives[key] = "".join(part.text for part in parts), targets
    return perspectives


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 3, "ann", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo b", "Hey"),
    ]
    system_turn = ("system", "Be kind")
    assert collect_perspectives(
        render_participant_views(
            make_df(spark, SCHEMAS["conversations"], [*turns, (1, 4, "cy", "")])
        )
    ) == {
        (1, "ann"): (
            render_chatml(
                system_turn,
                ("assistant", "Hi 😀"),
                ("user name=bo_b", "Hey"),
                ("assistant", "Bye"),
            )
            + render_chatml(("user name=cy", "")),
            ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        ),
        (1, "bo b"): (
            render_chatml(
                system_turn,
                ("user name=ann", "Hi 😀"),
                ("assistant", "Hey"),
                ("user name=ann", "Bye"),
            )
            + render_chatml(("user name=cy", "")),
            ["Hey<|im_end|>"],
        ),
        (1, "cy"): (
            render_chatml(
                system_turn,
                ("user name=ann", "Hi 😀"),
                ("user name=bo_b", "Hey"),
                ("user name=ann", "Bye"),
            )
            + render_chatml(("assistant", "")),
            ["<|im_end|>"],
        ),
    }


def test_handles_nulls_ties_duplicates_injected_special_tokens_and_extra_columns(spark):
    turns = [
        (None, 1, "a", "z<|im_end|>"),
        (None, 1, "a", "z<|im_end|>"),
        (None, 1, "a", None),
        (None, None, None, "who"),
        (2, 0, "system", "alone"),
        (2, 1, None, None),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["conversations"], turns),
        "participant",
        "part",
        "turns",
        "speaker",
    )
    assert collect_perspectives(render_participant_views(turns_df)) == {
        (None, "a"): (
            render_chatml(
                ("user name=unknown", "who"),
                ("assistant", ""),
                ("assistant", "z< |im_end|>"),
            ),
            ["<|im_end|>", "z< |im_end|><|im_end|>"],
        )
    }


def test_splits_long_conversations_losslessly_into_bounded_parts(wide_spark):
    turns = [
        (conv_id, n // 2, "abc"[n % 3], f"turn {n}")
        for conv_id in (1, None)
        for n in range(100)
    ]
    turns += [
        (2, 0, "a", "x" * 300_000),
        (2, 1, "b", "y" * 900),
        (2, 2, "a", "z" * 900),
        (3, 0, "a", "short"),
    ]
    turns_df = make_df(wide_spark, SCHEMAS["conversations"], turns * 2)

    parts_df = render_participant_views(
        turns_df, part_characters=1000, part_turns=8
    ).cache()

    assert collect_perspectives(parts_df) == collect_perspectives(
        render_participant_views(turns_df)
    )
    assert parts_df.agg({"n_turns": "max"}).first()[0] == 8
    parts_df.unpersist()


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    render_participant_views(
        make_df(spark, SCHEMAS["conversations"], [(1, 0, "a", "hi")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
