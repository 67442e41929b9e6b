"""The solver prompt: role, optional figure hint, stem, options and the reply format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PromptTemplate:
    intro: str = ("You are an experienced teacher of the national upper-secondary mathematics exam. "
                  "Work out the multiple-choice question below and answer with a JSON object.")
    figure_hint: str = " The question comes with figures; study them before answering."
    question_label: str = "Question: "
    options_label: str = "Choices: "
    reply_format: str = ('Answer format (exactly these keys): {"correct_answer": one of A, B, C, D; '
                         '"answer_explanation": a worked solution; '
                         '"difficulty_level": "Dễ", "Trung bình" or "Khó"; '
                         '"category": "Hình học" or "Đại số"}.')
    rules: str = ("Inside JSON strings write every LaTeX backslash as two backslashes, e.g. \\\\frac{1}{2}. "
                  "Reply with the JSON object and nothing else.")


DEFAULT_TEMPLATE = PromptTemplate()


def build_prompt(content: Column, options: Column, has_images: Column,
                 template: PromptTemplate = DEFAULT_TEMPLATE) -> Column:
    """Prompt text for one question; options are the JSON text ('{}' when NULL)."""
    return F.concat(
        F.lit(template.intro),
        F.when(has_images, F.lit(template.figure_hint)).otherwise(F.lit("")),
        F.lit("\n" + template.question_label), F.coalesce(content, F.lit("")),
        F.lit("\n" + template.options_label), F.coalesce(options, F.lit("{}")),
        F.lit("\n" + template.reply_format + "\n" + template.rules),
    )
