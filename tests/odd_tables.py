"""Small edge-case input tables with many ties, boundary values, duplicates and malformed values.

All people, addresses and corrupted strings are synthetic.
"""

from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support import utc

MISSING_VALUES = [None, "", "NULL"]
UUID = "0a1b2c3d-0000-4000-8000-00000000abcd"
USERS = [
    *(f"{number:08x}-0000-4000-9000-000000000000" for number in range(30)),
    *(UUID, UUID.upper(), f"{{{UUID}}}", UUID.replace("-", ""), f"{{{UUID}"),
    *("legacy-7", "", "NULL"),
]
UNKNOWN_USERS = [f"stranger-{number}" for number in range(6)]
TIMESTAMPS = [
    "2023-11-30T23:59:59.999Z",
    "2023-12-31T23:30:00-01:00",
    "2024-01-01T00:30:00Z",
    "2024-01-01 00:30:00",
    "2024-02-29",
    "2024-03-01T05:29:59.000001+05:30",
    "2025-02-28T12:00:00Z",
    "2025-03-01T00:00:00Z",
    "2025-06-20T08:00:00Z",
    "2025-07-01T00:00:00Z",
    "2025-07-01T00:00:00.001Z",
]
BAD_TIMESTAMPS = [
    *MISSING_VALUES,
    *(
        "2023-02-29",
        "2024-01-01T24:00:00Z",
        "2024-01-01Z",
        " 2024-01-01",
        "2024-1-1",
        "soon",
    ),
    *(
        "2024-01-01T00:00:00.1234567Z",
        "2024-01-01\n",
        "0000-01-01",
        "1969-12-31T23:59:59.5Z",
    ),
]
BIRTH_DATES = [
    "29/02/2000",
    "01/03/2000",
    "01/01/2000",
    "28/02/2007",
    "02/07/2025",
    "01/07/2025",
]
BAD_BIRTH_DATES = [
    *MISSING_VALUES,
    "31/02/2000",
    "1/2/2000",
    "2000-04-03",
    "01/01/0000",
    "05/10/1582",
    "Nov 1994",
]
CITIES = [
    "o'kel-vane 2ND",
    "O'KEL-VANE 2nd",
    "élan  vital",
    " padded ",
    "tab\tbed",
    "город",
    "新市",
]
EPOCHS = [
    "1.7001E+12",
    "1700524800000",
    "1.7010e12",
    "1701043199999",
    "+1.7016E+12",
    "1.7514E+12",
]
BAD_EPOCHS = [
    *MISSING_VALUES,
    *("TBD", "-1", "-1000", "1700524800000.5", " 1700524800000", "1E+15", "-0", "1e-9"),
]
CODES = ["B000001", "B000002", "B000003", "B000004", "B000005", "B000006", "BOPEN01"]
STATUSES = [
    "Applied",
    "Allocated",
    "Started",
    "Completed",
    "Dropped Out",
    "Rejected",
    "Withdrawn",
]
INSTITUTIONS = [
    *(
        "Oro College",
        "ORO COLLEGE",
        "Oro Colege",
        "Oro Coleg",
        "Oro Collage ",
        "Ora Collage",
    ),
    *(
        "École Nord",
        "Ecole Nord",
        "abcdefg",
        "abcdefgh",
        "abcdefgx",
        "OC",
        " ",
        "line\nbreak u",
    ),
    *("long " * 120 + suffix for suffix in ("a", "b", "bc", "xyz")),
]
OPPORTUNITIES = [
    ("Opportunity#1", " Data Intern ", "Internship", "OPP0001", "{why?}"),
    ("Opportunity#1-twin", "Data Intern", "Internship", "OPP0001", "{why?}"),
    ("Opportunity#2", "Summit", "Event", "OPP0002", "NULL"),
    ("Opportunity#2-rival", "A Summit", "Course", "OPP0002", ""),
    ("Opportunity#3", None, None, "OPP0003", "{open"),
    ("Opportunity#4", "\tTabbed", "", "OPP4 ", None),
    ("Opportunity#5", "No code", "Career", None, "{}"),
    ("Opportunity#6", "Cup", "competition", "NULL", "{"),
    ("unwanted", "Nobody applies", "Masterclass", "OPP0007", "{}"),
]
CAMPAIGN_LINES = [
    'North,"Spring, ""big"" push",done,campaign,10,,,Reach,2000,0.5,1,,2025-01-31',
    "North,#tagged,done,campaign,10,2,1,Leads,4,2.5,10.000001,5,01/02/2025",
    ',"",,campaign,-1,0,0,Leads,,,,0,1/2/2025',
    "NULL, padded ,NULL,,,,,,7,,1e2,,lifetime",
    "South,back\\slash – é,done,campaign,1,1,1,Leads,1,1,1,1,2025-02-29",
    *(",,,,,,,,2004,,11.000001,,", ",,,,,,,,,,,,", ",,,,5,,,,,,,,", ",,,,,,,,3,,,,"),
    *("", "short,row"),
    "South,extra,done,campaign,1,1,1,Leads,1,1,1,1,2025-01-01,note",
    "South,word,done,campaign,n/a,1,1,Leads,1,1,1,1,2025-01-01",
    "South,space,done,campaign, 1,1,1,Leads,1,1,1,1,2025-01-01",
    "South,huge,done,campaign,1,1,1,Leads,1,1,1000000000000,1,2025-01-01",
    'South,open,done,campaign,1,1,1,Leads,1,1,1,1,"2025-01-01',
]
FILE_NAMES = [
    "a.csv",
    "b c+d.csv",
    "100%=e.csv",
    "_f.csv",
    "007",
    "g:h#é.csv",
    "i.csv",
    "j.csv",
]
FEED_START = utc("2025-07-01")
STEPS = [timedelta(minutes=m) for m in (0, 0, 30, 31, 60, 90)]
DELAYS = [timedelta(hours=h) for h in (0, 0, 0, 1, 24, 25, 168, 169, 400, -30)]


class _TableBuilder:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, values, edge_cases=MISSING_VALUES, edge_case_rate=0.15):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else values
        )

    def with_copies(self, records: list) -> list:
        duplicates = self.random.choices(records, k=len(records) // 8)
        return self.random.sample(records + duplicates, len(records) + len(duplicates))

    def account(self, user: str) -> tuple:
        emails = [f"p{number}@mail.example" for number in range(60)]
        return (
            user,
            self.pick(
                emails, [*MISSING_VALUES, " P1@MAIL.example", "@.", "a@b", "a.b"], 0.3
            ),
            self.pick(
                ["Male", "Female", "Don%27t want to specify"],
                [*MISSING_VALUES, "female", "null"],
            ),
            self.pick(TIMESTAMPS, BAD_TIMESTAMPS),
            self.pick(TIMESTAMPS, BAD_TIMESTAMPS),
            self.pick(BIRTH_DATES, BAD_BIRTH_DATES, 0.3),
            self.pick(CITIES),
            self.pick(["1000"]),
            self.pick(["north", "North", "süd"], [*MISSING_VALUES, "NULLARBOR"]),
        )

    def learners(self) -> list:
        profiles = [
            (
                self.pick([f"Learner#{user}"], [user, None, f"Learner#Learner#{user}"]),
                self.pick(["Kenya", "kenya", "Cote d%27ivoire", "O%27Hare"]),
                self.pick(["Undergraduate", "Educator"]),
                self.pick(INSTITUTIONS),
                self.pick(["C++", " Art"]),
            )
            for user in [*USERS[2:], *USERS[2:5], *UNKNOWN_USERS[:3]]
        ]
        case_variants = [
            (*row[:3], row[3] and row[3].upper(), row[4]) for row in profiles[8:12]
        ]
        return self.with_copies(profiles + case_variants)

    def enrollment(self, users: list) -> tuple:
        user = self.pick(users, UNKNOWN_USERS)
        return (
            self.pick(
                [f"Learner#{user}"], [*MISSING_VALUES, user, f"Learner#{user} "], 0.1
            ),
            self.pick(
                [row[0] for row in OPPORTUNITIES[:-1]],
                [*MISSING_VALUES, "Opportunity#0"],
                0.05,
            ),
            self.pick(CODES, [*MISSING_VALUES, *MISSING_VALUES, "b000001", "B0"], 0.25),
            self.pick(TIMESTAMPS, BAD_TIMESTAMPS),
            self.pick(STATUSES, [*MISSING_VALUES, "completed"]),
        )

    def enrollments(self) -> list:
        records = [self.enrollment(USERS + [USERS[9]] * 15) for _ in range(500)]
        tied_records = [
            (f"Learner#{user}", opportunity, "B000006", timestamp, "Completed")
            for user in USERS[25:]
            for opportunity, timestamp in zip(
                ("Opportunity#1", "Opportunity#1-twin"), TIMESTAMPS[1:3]
            )
        ]
        return self.with_copies(records + tied_records)

    def cohort(self, code: str | None) -> tuple:
        return (
            self.pick(["Cohort#"], [*MISSING_VALUES, "COHORT#", "Group# "]),
            code,
            self.pick(EPOCHS[:4], BAD_EPOCHS),
            self.pick(EPOCHS[2:], BAD_EPOCHS),
            self.pick([1, 5, 20, 500], [None, 0, -3], 0.3),
        )

    def cohorts(self) -> list:
        codes = [*CODES, "B000002", self.pick(["B!"], [None], 0.5)]
        records = [self.cohort(code) for code in codes]
        unreferenced = [
            ("Cohort#", f"C{n}", epoch, "0", 5) for n, epoch in enumerate(BAD_EPOCHS)
        ]
        return self.with_copies(records + unreferenced)

    def campaign(self) -> tuple:
        def pick_count():
            return self.pick([1, 7, 40, 900], [None, 0, -2])

        def pick_amount():
            return self.pick(
                [Decimal("0.5"), Decimal(7), Decimal("280.25")], [None, Decimal(-1)]
            )

        return (
            self.pick(
                ["North", "South"], [*MISSING_VALUES, "  unknown", "unknown"], 0.3
            ),
            self.pick(["Spring", 'Say "hi", all', "two\nlines", " padded "]),
            self.pick(["done"]),
            self.pick(["campaign"]),
            *(pick_count(), pick_count(), pick_count()),
            self.pick(["Reach", "Leads"]),
            *(pick_count(), pick_amount(), pick_amount(), pick_amount()),
            self.pick(
                ["2024-05-01", "01/02/2025"],
                [*BAD_BIRTH_DATES, " 1/2/2000 ", "2025-02-29"],
                0.3,
            ),
        )

    def campaigns(self) -> list:
        footers = [{}, {"result": 5, "amount_spent_aed": Decimal(9)}]
        return self.with_copies([self.campaign() for _ in range(90)] + footers)

    def files(self, generate_line) -> list:
        def generate_csv():
            lines = [
                "\ufeffany,header",
                *(generate_line() for _ in range(self.random.randrange(14))),
            ]
            return self.pick(["\r\n"], ["\n"], 0.5).join(lines) + self.pick(
                ["\r\n"], [""], 0.5
            )

        contents = [generate_csv() for _ in FILE_NAMES[3:]]
        return [
            (name, FEED_START + timedelta(days=self.random.randrange(5)), content)
            for name, content in zip(
                FILE_NAMES, [*contents, contents[0], "", "header only"]
            )
        ]

    def cohort_line(self) -> str:
        fields = self.cohort(self.pick([*CODES, "BNEW001"]))
        line = ",".join("" if field is None else str(field) for field in fields)
        return line + self.pick([""], [",note", "x", "0000000000"])

    def enrollment_updates(self) -> list:
        records = []
        for update_id in self.random.sample(range(1000), 400):
            week_start = FEED_START + timedelta(weeks=self.random.randrange(9))
            changed_at = week_start + self.pick(STEPS, STEPS)
            operation = self.pick(["insert", "update"], ["delete"])
            row = self.enrollment([*USERS[:3], *USERS[7:11], ""])
            records.append(
                (
                    update_id,
                    operation,
                    *row,
                    changed_at,
                    changed_at + self.pick(DELAYS, DELAYS),
                )
            )
        return self.with_copies(records)

    def account_updates(self) -> list:
        records = []
        for update_id in self.random.sample(range(0, 1000, 2), 50):
            version = self.account(self.pick(USERS[5:14], UNKNOWN_USERS[:4]))
            timestamp_only_update = (*version[:4], self.pick(TIMESTAMPS), *version[5:])
            for offset, row in enumerate([version, timestamp_only_update]):
                received_at = FEED_START + timedelta(weeks=self.random.randrange(9))
                records.append((update_id + offset, *row, received_at))
        return self.with_copies(records)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    builder = _TableBuilder(seed)
    return {
        "accounts": [builder.account(user) for user in USERS],
        "learners": builder.learners(),
        "enrollments": builder.enrollments(),
        "opportunities": OPPORTUNITIES,
        "cohorts": builder.cohorts(),
        "campaigns": builder.campaigns(),
        "campaign_exports": builder.files(
            lambda: builder.random.choice(CAMPAIGN_LINES)
        ),
        "cohort_exports": builder.files(builder.cohort_line),
        "enrollment_updates": builder.enrollment_updates(),
        "account_updates": builder.account_updates(),
    }
