"""Customer notifications for account lifecycle events."""

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, trim, when

from meterbook.functions.text import has_text
from meterbook.operators.events import deduplicate_events
from meterbook.operators.keyed import add_match_flag
from meterbook.sources.tables import Tables


@dataclass(frozen=True)
class Template:
    """A notice's subject and body. Both may use ``{name}``, ``{login}`` and ``{service_id}``, but never a password."""

    subject: str
    body: str


def _make_default_template(action: str, postscript: str = "") -> Template:
    subject = f"Your cloud account has been {action}"
    return Template(subject, f"Dear {{name}},\n{subject}.{postscript}")


TEMPLATES = {
    "create": _make_default_template("created", "\nlogin: {login}"),
    "suspend": _make_default_template("suspended"),
    "unsuspend": _make_default_template("unsuspended"),
    "terminate": _make_default_template("terminated"),
}


def _render_template(text: str, values: Mapping[str, Column]) -> Column:
    """Render the text as one concatenation, so that braces in a customer's name are never parsed as placeholders."""
    parts = []
    for literal, field, _, _ in Formatter().parse(text):
        parts.append(lit(literal))
        if field is not None:
            if field not in values:
                raise ValueError(
                    f"A notice can use {sorted(values)}, but not {field!r}"
                )
            parts.append(values[field])
    return concat(*parts)


def build_notices(
    tables: Tables, templates: Mapping[str, Template] = TEMPLATES
) -> DataFrame:
    """Render one notice per successful action that has a template and a client with an email address."""
    actions = deduplicate_events(
        tables.module_events,
        templates,
        "kind",
        "service_id",
        "server_id",
        "cloud_user_id",
    )
    successful = add_match_flag(
        actions, tables.account_links, ["server_id", "service_id"], "is_linked"
    ).where("if(kind = 'create', cloud_user_id IS NOT NULL, is_linked)")
    values = {
        "name": trim(concat_ws(" ", "first_name", "last_name")),
        "login": col("email"),
        "service_id": col("service_id").cast("string"),
    }

    def render_part(part: str) -> Column:
        cases = [
            when(col("kind") == kind, _render_template(getattr(template, part), values))
            for kind, template in templates.items()
        ]
        return coalesce(*cases).alias(part)

    return (
        successful.join(tables.services.select("service_id", "client_id"), "service_id")
        .join(tables.billing_clients.where(has_text("email")), "client_id")
        .select(
            "event_id",
            "service_id",
            col("email").alias("recipient"),
            render_part("subject"),
            render_part("body"),
        )
    )
