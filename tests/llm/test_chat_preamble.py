"""Loss spans of templates that write something before the first turn; the turns are made up for the test."""

import pytest

from gridtrace.llm import chat


def with_preamble(turns, opened=None):
    return "<start>" + chat.marked_turns(turns, opened)


@pytest.mark.parametrize("turns", [[("assistant", "hello")], [("user", "hi"), ("assistant", "hello"), ("assistant", "")]])
@pytest.mark.parametrize("template", [chat.marked_turns, with_preamble])
def test_loss_span_is_the_assistant_text(template, turns):
    made = list(chat.render_block(template, turns))
    assert "".join(text for text, *_ in made) == template(turns)
    assert [text[start:end] for text, start, end, _ in made] == [said if role == "assistant" else "" for role, said in turns]
