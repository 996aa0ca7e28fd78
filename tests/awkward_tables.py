"""Small tables of edge cases: nulls, NaN, unusual Unicode, malformed JSON, duplicates and skewed keys.

All data here, including the corrupted texts and the names of people and companies, is synthetic.
"""

import json
import random

from corpusmill.sources.tables import SCHEMAS
from tests.support import word_rows, write_table

NAN, INFINITY = float("nan"), float("inf")

WORDS = (
    "the of not is no good bad poor broken library br a I cats boxes wolves ladies women mice glasses buses "
    "walking batteries café CAFÉ naïve straße ½½½ x½ 123 4x4 a_b __ don't DON'T it's we'll n't x-n't don't's "
    "'s well-known a--b rock'n'roll 商品 \U0001d400\U0001d401's \U0001f600 ｚｚ ١٢٣ e\u0301e NA null"
).split()
NOISE = [
    "<b>",
    "</b>",
    "<br />",
    "<a\nhref>",
    "<",
    ">",
    "http://x.example/a?b=1",
    "HTTP://X",
    "http",
    "xhttpy",
    "&amp;",
    ".",
    "!",
    "?",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "'",
    "-",
    "#",
    "|",
]
SEPARATORS = [" "] * 14 + [
    "",
    "  ",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "\xa0",
    "\x85",
    "\u2028",
    "\u3000",
    "\x1c",
    "\x00",
]
NAMES = [
    ("acme", "Acme Labs", "ORGANIZATION", 0.5),
    ("acme labs", "Acme Labs", "ORGANIZATION", 0.9),
    ("labs & sons", "Labs & Sons", "ORGANIZATION", 0.8),
    ("sons inc.", "Sons Inc.", "ORGANIZATION", 1.0),
    ("'t hart", "'t Hart", "PERSON", 0.7),
    ("zoë o'neil", "Zoë O'Neil", "PERSON", 1.0),
    ("o'neil", "Zoë O'Neil", "PERSON", 0.6),
    ("may", "May Lund", "PERSON", 0.4),
    ("port may", "Port May", "LOCATION", 0.9),
    ("may 1, 2020", "Spring Fair", "EVENT", 0.5),
    ("million mile race", "Million Mile Race", "EVENT", 1.0),
]
TRIGGERS = [
    ("bought", "CORPORATE_ACQUISITION"),
    ("acquired", "CORPORATE_ACQUISITION"),
    ("public offering", "SECONDARY_OFFERING"),
    ("initial public offering", "IPO"),
    ("labs", "INVESTMENT_GENERAL"),
]
FACTS = [
    "Acme Labs & Sons Inc.",
    "Port May 3, 2021",
    "May 12, 2019",
    "MAY 1, 2020",
    "june 123, 2020",
    "July 4, 20211",
    "$5",
    "$1,200.50 Million",
    "$1,200x",
    "$3 million mile race",
    "$7 billions",
    "US$9",
    "$.5",
    "\U0001d400$4",
]
# Names that would be hidden, escaped, globbed or decompressed if used as file names without sanitizing.
FILE_NAMES = [
    "plain.txt",
    "_hidden",
    ".dot",
    "a b+c%20d",
    "x/../y",
    "[a]*{b}",
    "wire.gz",
    "é:=",
    "",
    "Plain.txt",
]
MALFORMED_PAYLOADS = [
    "",
    "[]",
    "{}",
    "null",
    "7",
    "closed",
    '{"KeyPhrases": null}',
    '{"Entities": "[]"}',
    '{"KeyPhrases": [',
    '{"keyphrases": [], "entities": []}',
    '{"KeyPhrases": [], "Entities": []} x',
    '{"KeyPhrases": []}{"Entities": []}',
    '{"KeyPhrases": [], "Entities": []}]',
    '[{"KeyPhrases": [], "Entities": []}]',
    "{'KeyPhrases': []}",
    '{"ErrorCode": 5}',
    '{"ErrorCode": "TIMED_OUT"}',
    '{"ErrorCode": "", "KeyPhrases": 1, "Entities": {}}',
    '{"KeyPhrases": [{"Text": "a", "Score": 0.5}], "Entities": [], "File": "x", "File": "x"}',
    '{"ErrorCode": "E", "x": 1, "x": 2}',
]


def write_edge_case_tables(output_dir, seed=0):
    """Write every input table of the ``plans`` queries to ``output_dir``. Rows are deterministic for a given seed."""
    generator = _TableGenerator(seed)
    for table_name in (name for name in SCHEMAS if hasattr(generator, name)):
        rows = getattr(generator, table_name)()
        generator.shuffle(rows)
        write_table(output_dir, table_name, rows)


class _TableGenerator(random.Random):
    """Random test data generator with one method per table that returns its rows."""

    def ids(self, count):
        return [-3, 2**40, *self.sample(range(10 * count), count - 2)]

    def maybe(self, value, *alternatives):
        """Return ``value`` 85% of the time, otherwise ``None`` or one of ``alternatives``."""
        return value if self.random() < 0.85 else self.choice([None, *alternatives])

    def some(self, make_item, max_items):
        return self.maybe(
            [self.maybe(make_item()) for _ in range(self.randrange(max_items + 1))]
        )

    def text(self, token_limit=30, tokens=(*WORDS, *WORDS, *NOISE)):
        fragments = [
            self.choice(SEPARATORS) + self.choice(tokens)
            for _ in range(self.randrange(token_limit))
        ]
        return "".join(fragments) + self.choice(SEPARATORS)

    def story(self):
        terms = [row[0] for row in NAMES + TRIGGERS]
        return self.text(
            60,
            WORDS
            + NOISE
            + [". "] * 8
            + FACTS
            + terms
            + [term.title() for term in terms] * 2,
        )

    def file_name(self):
        return self.choice(FILE_NAMES + FILE_NAMES[:1] * 5)

    def score(self):
        return self.choice([0.9, 0.75, 1.0, 0.6, 0.51, 0.8, 0.5, 0.2, None, NAN])

    def lexicon(self):
        polarity = {
            "bad": 0.1,
            "poor": 0.2,
            "good": -0.3,
            "broken": 900.0,
            "the": NAN,
            "of": INFINITY,
        }
        return [
            *word_rows("stop", "the of not is no a i don't n't it t s cat"),
            *word_rows("keep", "not n't good"),
            *word_rows(
                "noun", "cat box wolf lady woman mouse glass glasses bus buse battery"
            ),
            ("irregular", "mice", "mouse", "WORD", 1.0),
            ("irregular", "boxes", "unlisted", "WORD", 1.0),
            *[("name", *row) for row in NAMES],
            *[("trigger", entry, entry, tag, 0.8) for entry, tag in TRIGGERS],
            *[
                ("polarity", term, term, "WORD", weight)
                for term, weight in polarity.items()
            ],
            ("topic", "0", "Pets", "WORD", 1.0),
            ("topic", "03", "Never used", "WORD", 1.0),
        ]

    def documents(self):
        texts = [self.text()] * 20 + [self.maybe(self.text(), "") for _ in range(40)]
        return [
            (i, text, self.maybe("en", "EN", "fr"), "web", 0)
            for i, text in zip(self.ids(60), texts)
        ]

    def pages(self):
        return [
            (i, "page", self.maybe(self.text(), "", "<" * 3_000)) for i in self.ids(80)
        ]

    def corpus_lines(self):
        return [(i, self.text(60)) for i in self.ids(40)]

    def embeddings(self):
        edge_cases = [
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [NAN],
            [INFINITY, 1.0],
            [3.0, -4.0],
            [3e38, 3e38],
            [1e-40],
        ]
        return [(i, vector, 0) for i, vector in enumerate(edge_cases)]

    def reviews(self):
        return [
            (
                i,
                self.maybe(self.text(), "", " ", "NA", "null", '"', '""', "\r"),
                self.maybe(self.text(5), "", '"a', 'a"', "\\"),
                self.maybe(True, False),
                self.maybe(self.randrange(2**31)),
                self.maybe(self.random(), NAN, INFINITY, -INFINITY, 1e-300),
                self.maybe(self.randrange(2), 2, -1),
            )
            for i in self.ids(200)
        ]

    def messages(self):
        markers = [
            "",
            "--",
            " -- ",
            "- -",
            "\xa0",
            "> old",
            " > kept",
            "| bar",
            "In article 1",
            "Kim wrote:",
            "WROTE:",
        ]

        def make_content():
            header = "From: kim" + self.choice(["\n\n"] * 8 + ["\r\n\r\n", "\n"])
            lines = [
                self.text(40) if self.randrange(3) else self.choice(markers)
                for _ in range(self.randrange(12))
            ]
            return (self.maybe(header + "\n".join(lines)) or "").encode(
                "latin-1", "ignore"
            )

        return [
            (i, f"folder é/{'long' * 30}/{i}", self.file_name(), make_content())
            for i in self.ids(150)
        ]

    def plots(self):
        movie_ids = [1, 1, 1, 1, *range(10)]
        long_plot = "\U0001f600 cats " * 900
        return [
            (
                line_no,
                self.maybe(self.choice(movie_ids)),
                self.maybe(self.story(), "", long_plot),
            )
            for line_no in [*range(0, 120, 2), 2**40]
        ]

    def movies(self):
        def make_movie(movie_id):
            name = self.maybe(self.text(4), "", "Twin")
            revenue = self.maybe(1e21, NAN)
            return (
                movie_id,
                self.maybe("/c/1", ""),
                name,
                "1999",
                revenue,
                90.5,
                '{"a": "b\\"}',
                "{}",
                None,
            )

        rows = [make_movie(movie_id) for movie_id in range(8)]
        return rows + rows[:3] * 2

    def plot_annotations(self):
        def make_item():
            fields = {
                "Text": self.maybe(
                    self.choice(["acme", "Acme", "acme ", "é\U0001f600", ""]), 7, ["x"]
                ),
                "Type": self.maybe(
                    self.choice(["PERSON", "LOCATION", "EVENT", "ORGANIZATION"]),
                    "person",
                    "DATE",
                ),
                "Score": self.maybe(round(self.random(), 4), 1, "2", True, 1e-7),
                "BeginOffset": self.maybe(0, "x"),
                "EndOffset": 4,
            }
            return self.maybe(
                {name: value for name, value in fields.items() if self.random() < 0.9},
                3,
                [],
            )

        def make_payload():
            record = {
                field: [make_item() for _ in range(self.randrange(9))]
                for field in ("KeyPhrases", "Entities")
            }
            return (
                " "
                + json.dumps({**record, "ErrorCode": self.choice([None, "IGNORED"])})
                + "\n"
            )

        payloads = MALFORMED_PAYLOADS * 2 + [make_payload() for _ in range(300)]
        lines = [0] * 20 + list(range(0, 130, 2))
        jobs = ["phrases", "entities"] * 10 + ["other"]
        rows = [
            (i, self.choice(lines), self.choice(jobs), text)
            for i, text in zip(self.ids(len(payloads)), payloads)
        ]
        return rows + rows[::7] + rows[-1:] * 50

    def press_releases(self):
        return [
            (i, self.file_name(), self.maybe(self.story(), " ") or "")
            for i in self.ids(120)
        ]

    def event_annotations(self):
        def make_span(texts, types):
            return {
                "begin_offset": self.maybe(self.randrange(6)),
                "end_offset": self.maybe(self.randrange(9)),
                "text": self.maybe(self.choice(texts), ""),
                "type": self.maybe(self.choice(types)),
                "score": self.score(),
                "group_score": self.score(),
            }

        def make_entity():
            names = [
                "Acme Labs",
                "ACME LABS",
                "\U0001f600" * 7,
                "ｚ" * 7,
                *[f"Firm {self.randrange(200)}"] * 12,
            ]
            return {
                "mentions": self.some(
                    lambda: make_span(names, ["ORGANIZATION"] * 6 + ["PERSON"]), 4
                )
            }

        def make_argument():
            return {
                "entity_index": self.maybe(self.randrange(4), -1, 2**31 - 1),
                "role": self.maybe(
                    self.choice(["BUYER", "buyer", "a.b c", "triggers"]), ""
                ),
                "score": self.score(),
            }

        def make_event():
            triggers = self.some(
                lambda: make_span(["sold", "Sold"], ["IPO", "MERGER"]), 4
            )
            return {"triggers": triggers, "arguments": self.some(make_argument, 10)}

        rows = [
            (i, "wire.txt", i, self.some(make_entity, 7), self.some(make_event, 5))
            for i in self.ids(250)
        ]
        return rows + rows[::5] + rows[:1] * 100

    def word_vectors(self):
        def make_vector():
            return [self.gauss(0, 1) for _ in range(50)]

        duplicate = make_vector()
        edge_cases = {
            "the": [0.0] * 50,
            "of": [],
            "not": make_vector()[1:],
            "is": [NAN] * 50,
            "no": [None] * 50,
            "good": duplicate,
            "bad": duplicate,
            "": make_vector(),
            "two words": make_vector(),
            "a\xa0b": make_vector(),
            "</s>": [1e-30] * 50,
        }
        regular_words = "poor broken cats boxes ladies café walk library don 商品 \U0001d400\U0001d401".split()
        entries = [
            *edge_cases.items(),
            *[(word, make_vector()) for word in regular_words],
        ]
        return [(word, 3 * rank, vector) for rank, (word, vector) in enumerate(entries)]

    def word_pairs(self):
        words = "good bad GOOD poor cats Café the is unknown boxes".split()
        return [
            (
                i,
                *self.choices(words, k=2),
                self.maybe(float(self.randrange(4)), NAN, INFINITY, -0.0),
            )
            for i in self.ids(90)
        ]

    def topic_weights(self):
        def make_weights():
            tied_weight = self.maybe(float(self.randrange(-3, 3)), NAN, -INFINITY)
            return [tied_weight, None, 800 + self.random(), self.gauss(0, 2), 0.5][
                : self.choice([5, 5, 5, 3, 0])
            ]

        return [
            (term, make_weights())
            for term in sorted(
                {word.lower() for word in WORDS} | {"acme", "labs", "may"}
            )
        ]
