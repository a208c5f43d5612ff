"""Random edge-case graph, generated from small pools of IDs and strings to force collisions and duplicates."""

from datetime import datetime, timedelta
from random import Random

from lacuna.vocabulary import COMMONS, ENTITY_URL, TAXON
from tests.builders import Tables

ENTITIES = [f"Q{number}" for number in range(1, 61)]
TARGETS = [*ENTITIES, *["Q7"] * 10, "Q999", "_:b1", "", None]
CLASSES = [TAXON, COMMONS, "Q1", "Q2", "Q3", "Q4"]
LANGUAGES = [*["en"] * 10, *["es"] * 4, "de", "EN", "en-gb", "x/y=z", "", None]
TERM_TYPES = [*["label", "description", "alias"] * 6, "note", None]

# Synthetic strings, deliberately malformed to exercise edge cases in text handling.
TEXTS = [
    *[
        "otter",
        "Otter",
        "otters",
        "outer",
        "ótter",
        "o\u0301tter",
        "otter🌿",
        "выдра",
        "Выдры",
        "sea otter",
    ]
    * 2,
    *[
        "NA",
        "NULL",
        "",
        None,
        " ",
        " otter ",
        "\u00a0otter",
        "a, b",
        ", ",
        "—",
        "（",
        "🌿",
        "entity",
    ],
    *[
        '"',
        'say "hi"',
        "tab\there",
        "two\nlines",
        "back\\",
        "#1",
        "<b>&</b>",
        "Q7",
        "Q7\n",
        "Q10 enzyme",
        "q5",
    ],
]


def build_edge_case_tables(seed: int = 0) -> Tables:
    """Generate random edge-case rows for every input table."""
    tables, random = Tables(), Random(seed)
    for populate in (
        _add_terms,
        _add_statements,
        _add_edits,
        _add_staged_rows,
        _add_saved_extracts,
        _add_languages,
    ):
        populate(tables, random)
    for table in (
        "entity_statements",
        "statement_qualifiers",
        "term_edits",
        "staged_aliases",
        "commons_bindings",
    ):
        rows = tables.rows[table]
        rows += random.choices(rows, k=len(rows) // 4)
    for rows in tables.rows.values():
        random.shuffle(rows)
    return tables


def _random_term(random: Random) -> dict:
    choice = random.choice
    return {
        "entity": choice([*ENTITIES[:50], *["Q7"] * 20, None]),
        "term_type": choice(TERM_TYPES),
        "text": choice(TEXTS),
        "language": choice(LANGUAGES),
        "term_entity_type": choice([*["item"] * 18, "property", None]),
        "term_entity_id": choice([7, 0, None]),
        "term_search_key": choice(["otter", "na", "", None]),
        "term_weight": choice([0.0, 0.5, 0.5, -1.0, float("nan"), None]),
    }


def _add_terms(tables: Tables, random: Random) -> None:
    for _ in range(600):
        tables.term(**_random_term(random))
    for near_duplicate_id in ENTITIES[50:58]:
        for name in random.sample(
            ["stoat", "stoats", "weasel", "mink", "ferret", "sable"],
            random.randint(3, 6),
        ):
            tables.term(near_duplicate_id, random.choice(["label", "alias"]), name)
        tables.term(near_duplicate_id, "description", "small hunter")


def _add_statements(tables: Tables, random: Random) -> None:
    choice = random.choice

    def add_random_statements(
        count: int,
        subjects: list,
        prop: str,
        values: list,
        value_type="item",
        languages=(None,),
    ) -> None:
        for _ in range(count):
            best_rank = random.random() < 0.85
            statement_id = tables.statement(
                choice(subjects),
                prop,
                choice(values),
                value_type,
                choice(languages),
                best_rank,
            )
            for _ in range(choice([0, 0, 1, 3])):
                parent_id = choice([*[statement_id] * 9, "unknown"])
                tables.add(
                    "statement_qualifiers",
                    parent_id,
                    choice(["P642", "P642", "P7006"]),
                    choice(TARGETS),
                )

    add_random_statements(
        130,
        ENTITIES,
        "P31",
        [*[TAXON, COMMONS] * 4, *CLASSES, None],
        languages=[None, "de"],
    )
    add_random_statements(70, ENTITIES, "P1843", TEXTS, "string", LANGUAGES)
    add_random_statements(30, ENTITIES, "P1889", TARGETS)
    add_random_statements(30, ENTITIES[50:58], "P1889", ENTITIES[50:58])
    add_random_statements(8, CLASSES, "P7001", [*CLASSES, "Q5", None])
    add_random_statements(90, ENTITIES, "P7002", TARGETS)
    add_random_statements(90, ENTITIES, "P7004", TEXTS, "string")
    add_random_statements(20, ENTITIES, "P7101", TEXTS, "external-id")
    add_random_statements(20, ENTITIES, "P7007", ["2001-01-01", None], "time")


def _add_edits(tables: Tables, random: Random) -> None:
    row_ids = [*range(1, 80), *range(9000, 9020)]
    for edit_id in random.sample(range(1000), 250):
        edited_at = datetime(2024, 3, 9, 23, 59, 59) + timedelta(
            days=random.choice([0, 1, 4]), seconds=random.randint(0, 1)
        )
        logged_at = edited_at + timedelta(seconds=random.choice([0, 600, 601, 250_000]))
        kind = random.choice([*["insert", "update", "delete"] * 5, "restore"])
        tables.edit(
            kind,
            random.choice(row_ids),
            edited_at,
            edit_id=edit_id,
            logged_at=logged_at,
            **_random_term(random),
        )


def _add_staged_rows(tables: Tables, random: Random) -> None:
    entities = [*TARGETS, "entity", "entity", "NA", "q7"]
    for position in range(1, 50):
        tables.add(
            "review_list", position, random.choice([*ENTITIES[7:], "Q999", None])
        )
        tables.add("staged_aliases", random.choice(entities), random.choice(TEXTS))
        tables.add("staged_common_names", random.choice(entities), random.choice(TEXTS))
    tables.add("staged_aliases", None, None)
    tables.add("staged_aliases", "Q998", None)


def _add_saved_extracts(tables: Tables, random: Random) -> None:
    choice = random.choice
    texts = [text for text in TEXTS if text is not None and "\n" not in text]
    ids = ["Q1", "Q2", "NA"]

    def maybe_quote(text: str) -> str:
        return '"' + text.replace('"', '""') + '"' if random.random() < 0.7 else text

    for _ in range(150):
        rollup_fields = [
            choice([*ENTITIES[:20], "entity", "NA", ""]),
            choice(TERM_TYPES) or "NULL",
            *random.choices(texts, k=3),
        ]
        tables.lines(
            "rollup_lines",
            "\t".join(rollup_fields)
            + choice([*[""] * 20, " WARN: slow", "parquet-hadoop"]),
        )
        extract_fields = [
            choice(ids),
            choice(["otter", ""]),
            choice(["en", "fr"]),
            choice(["—", "NA"]),
            choice(ids[1:]),
            "NA",
        ]
        extract_fields += [
            choice(texts),
            choice([choice(texts), "NA"]),
            choice(ids[1:]),
            choice(["NA", "NA", "herd"]),
        ]
        example_id = choice(
            [*["1", "007", "9" * 18] * 6, "9" * 19, "-1", '"1"', "example", ""]
        )
        tables.lines(
            "extract_lines", "\t".join([example_id, *map(maybe_quote, extract_fields)])
        )
        item, group, different_from = (
            choice([ENTITY_URL + choice(ENTITIES[:12])] * 4 + ["_:b1", "Q1x", ""])
            for _ in range(3)
        )
        label, description, group_label, different_from_label, aliases = random.choices(
            TEXTS, k=5
        )
        tables.add(
            "commons_bindings",
            item,
            label,
            description,
            group or None,
            group_label,
            different_from,
            different_from_label,
            aliases,
        )
    tables.lines("rollup_lines", "", "Q77\tNULL\t\tNA\tNULL", "Q1\tlabel")
    tables.lines("extract_lines", "", "1\tQ1")


def _add_languages(tables: Tables, _: Random) -> None:
    fallbacks = {
        "en": None,
        "es": "de",
        "de": "fo",
        "fo": "es",
        "en-gb": "en",
        "nn": "EN",
        "ja": "ja",
    }
    for code, fallback in fallbacks.items():
        tables.add("language_codes", code, code.title(), fallback)
