"""Prompt construction and reply cleanup for the scoring model."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, regexp_replace, replace, split, when

from moodtape.functions.columns import ColumnOrName
from moodtape.functions.text import strip
from moodtape.settings import ASPECTS

# Common JSON errors in model output and their replacements, applied in this order.
REPAIRS = (("\n", ""), (" ", ""), ("\t", ""), ("}{", "},{"), ('""', '"'), (",,", ","))


def scoring_prompt(
    text: ColumnOrName, retry: bool = False, aspects: Sequence[str] = ASPECTS
) -> Column:
    """Build the prompt: instructions followed by the full article. Set ``retry`` after an invalid reply."""
    format_instructions = (
        "Answer with only a JSON object that has three keys: overall_sentiment (a number from -1 to 1), "
        f"confidence_score (0 to 1) and aspects. aspects maps each of {', '.join(aspects)} to an object "
        "with the keys sentiment (-1 to 1) and relevant (true or false).\n"
    )
    task_instructions = (
        "Read the article below and rate what it means for the market of the asset it covers. The worst "
        "possible news is -1 and the best is 1. Reported events weigh more than opinion or rumour. An "
        "aspect is relevant only if the article deals with it.\n"
    )
    preamble = "Your last reply was invalid.\n" if retry else task_instructions
    return concat(lit(f"{preamble}{format_instructions}\nText to rate:\n"), text)


def is_fenced(reply: ColumnOrName) -> Column:
    """Check whether the reply starts with a Markdown code fence."""
    return strip(reply).startswith("```")


def strip_code_fence(reply: ColumnOrName) -> Column:
    """Trim the reply and, if it starts with a code fence, drop its first and last lines.

    A one-line fenced reply returns null, and a two-line one returns its second line.
    """
    text = strip(reply)
    body = get(split(text, "\n", 2), 1)
    return when(is_fenced(reply), regexp_replace(body, r"\n[^\n]*+\z", "")).otherwise(
        text
    )


def clean_reply(reply: ColumnOrName) -> Column:
    """Strip the code fence and repair common JSON errors. Replacements also apply inside JSON strings."""
    text = strip_code_fence(reply)
    for search, replacement in REPAIRS:
        text = replace(text, lit(search), lit(replacement))
    return text
