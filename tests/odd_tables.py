"""Generate small tables of deliberately dirty data. All values, including corrupted text, are synthetic test data.

Keys are drawn from narrow ranges, so duplicates, key collisions and orphaned foreign keys are common.
"""

import json
import random
from datetime import date, datetime, timedelta

from crewbrief.sources.snapshots import FORMS
from tests.builders import NOW, RECEIPT_BODY, ago, elements, soap_envelope, work_body

LARGE_ID = 2**40
DAYS = [date(2024, 1, day) for day in (13, 14, 15, 15, 16)]
SURNAMES = [
    "Иванов",
    "ИВАНОВ",
    "Иванов_И",
    "Ивонов",
    "Ёжиков",
    "Ежиков",
    "Чехов",
    "Ілєнко",
    'О"Нил\\',
    "100%",
    "",
]
FIRST_NAMES = ["Иван", "Иван", "Юрий", "1", "2", "🔧", ""]
PATRONYMICS = ["", "", "Ильич", "Щукич "]
PERSON_IDS = ["", "p1", *(f"P{n}" for n in range(22))]
JOB_CODES = ["", "jp1", "JP1 ", "Ш-1", *(f"JP{n}" for n in range(8))]
PERSONNEL_NUMBERS = ["", "007", "7", *map(str, range(100, 112))]
BAD_INTEGERS = ["", "12.5", "1 024", "x", "٣", "99999999999999999999", None]
DATE_TEXTS = [
    *(
        "15.01.2024",
        "14.01.2024 23:59:59",
        "2024-01-15",
        "2024-01-13 07:00:00",
        "2024-01-15 08:30:00.000",
    ),
    *(
        "2024-03-31 02:30:00",
        "31.02.2024",
        "15.01.2024 24:00:00",
        "2024-01-15 08:30:00.500",
        "5.1.2024",
    ),
    *(" 15.01.2024", "15.01.2024\n", "2024-01-15T08:00:00", "завтра", "", None),
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html><body>Try later<br></body></html>",
    "<html><body/></html>",
]


class EdgeCaseTables(random.Random):
    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def enterprise(self):
        return self.choice([1, 1, 1, 2, 3, 4, LARGE_ID, 9])

    def crew(self):
        return {"pred_id": self.enterprise(), "podr_id": self.choice([0, 1, 1, 2])}

    def names(self):
        return self.choice(SURNAMES), self.choice(FIRST_NAMES), self.choice(PATRONYMICS)

    def moment(self, hours=60):
        return ago(
            minutes=20 * self.randrange(hours * 3), seconds=self.choice([0, 0, 1])
        )

    def audit(self):
        added = datetime(2023, 1, self.randint(1, 3))
        return {
            "deleted": self.maybe(self.moment(200), 0.25),
            "added": added,
            "modified": self.maybe(added, 0.3),
        }

    def labels(self):
        return {
            name: self.maybe(self.choice(["", "Цех", "Цех "]))
            for name in ("name", "sname", "vname")
        }

    def reply(self, body, fault_rate=0.15):
        """Return reply columns for ``body``, injecting a transport error or a corrupted body at ``fault_rate``."""
        if self.random() > fault_rate:
            return {"body": body}
        corrupted_bodies = [
            body[: len(body) // 2],
            f"{body} junk",
            body + body,
            f"{body}\n",
            self.choice(MALFORMED_BODIES),
        ]
        error_replies = [
            {"body": self.maybe(body, 0.5), "error": error}
            for error in ("timeout", "HTTP 404")
        ]
        return self.choice(
            [*({"body": text} for text in corrupted_bodies), *error_replies]
        )

    def numbered(self, rows):
        self.shuffle(rows)
        return [
            {**row, "seq": LARGE_ID + 1000 * index} for index, row in enumerate(rows)
        ]

    def record(self, form):
        surname, first_name, patronymic = self.names()
        values = {
            "name": surname,
            "first_name": first_name,
            "last_name": patronymic,
            "personid": self.choice(PERSON_IDS),
        }
        values |= {
            "pred_id": self.enterprise(),
            "sotr_id": self.randrange(40),
            "vd_id": self.choice([0, 900, 2**31]),
        }
        values |= {
            "pred_v_id": self.randrange(14),
            "pred_n_id": self.randrange(14),
            "gr_id": 70,
            "sname": "",
            "vname": "",
        }
        if form.table.name != "staff":
            values["name"] = self.choice(["Цех", "Цех", 'Цех "А"\\'])
        record = {
            "Cor_Tip": self.choice(["", "I", "I", "D", "D", "d", "D "]),
            "extra": [1],
        }
        for field, column in form.fields.items():
            record[field] = value = values.get(column, self.randrange(3))
            if isinstance(value, int):
                representations = [str(value)] * 20 + [
                    value,
                    f" {value}\n",
                    f"+{value}",
                    f"00{value}",
                    self.choice(BAD_INTEGERS),
                ]
                record[field] = self.choice(representations)
        return {
            field.upper() if self.random() < 0.01 else field: value
            for field, value in record.items()
        }

    def master_feed(self):
        pages = [{"form_id": 5, "fetched_at": NOW, "body": '{"d": [{}]}'}]
        pages += [
            {"form_id": FORMS[0].form_id, "fetched_at": ago(days=9), "error": "timeout"}
        ]
        for form in FORMS:
            record_pool = [
                self.record(form)
                for _ in range(70 if form.table.name == "staff" else 22)
            ]
            for fetched_at in [ago(days=days) for days in (1, 2, 3, 4)] * 3:
                rows = [
                    self.choice([json.dumps(r), r])
                    for r in self.choices(record_pool, k=len(record_pool) // 5)
                ]
                rows += self.sample(
                    [None, "row skipped", 7, [1], '{"Name": "x"} junk'],
                    self.choice([0, 0, 1]),
                )
                valid_bodies = [
                    {"d": rows},
                    {"rows": rows, "columns": [1]},
                    {"Z": 1, "я": rows},
                ] * 4
                body = self.choice(
                    [
                        *valid_bodies,
                        {"d": rows, "warning": "[1]"},
                        {"d": []},
                        {"d": None},
                        {},
                    ]
                )
                pages.append(
                    {
                        "form_id": form.form_id,
                        "fetched_at": fetched_at,
                        **self.reply(json.dumps(body)),
                    }
                )
        return self.numbered(pages)

    def item(self):
        item_id = LARGE_ID + self.randrange(170)
        edge_case_ids = [
            f" +{item_id} ",
            "",
            "",
            None,
            0,
            "№5",
            " ",
            "5\x7f",
            "5.0",
            2**63,
        ]
        return {
            "jpinstructionsid": self.choice([item_id] * 50 + edge_case_ids),
            "priority": self.maybe("<jpnum>nested</jpnum>", 0.1),
            "targstartdate": self.choice(DATE_TEXTS),
            "jpnum": self.maybe(self.choice(JOB_CODES), 0.95),
            "personid": self.maybe(self.choice(PERSON_IDS), 0.95),
            "tpperson": self.maybe(self.choice(PERSONNEL_NUMBERS)),
            "displayname": self.maybe(" ".join(self.names())),
            "comments": self.choice(
                [None, "", " ", "a &amp; b", " <![CDATA[<b>]]>&#33;"]
            ),
        }

    def work_feed(self):
        polls = []
        for _ in range(170):
            body = work_body(
                *(self.item() for _ in range(self.choice([0, 0, 1, 2, 5])))
            )
            fault = soap_envelope(
                f"<S:Fault>{elements(faultcode='Server', faultstring=self.maybe('a &gt; b'))}</S:Fault>"
            )
            indented = '<?xml version="1.0"?>\n<!-- -->' + body.replace(
                "<S:Body>", "\n <S:Header/>\n <S:Body>\n "
            )
            body = self.choice(
                [
                    *[body] * 8,
                    indented,
                    body.replace("JPI>", "n:JPI>"),
                    body.replace("Envelope", "E"),
                    fault,
                ]
            )
            fetched_at = self.moment(9) - timedelta(
                microseconds=self.choice([0, 0, 0, 500])
            )
            polls.append(
                {
                    **self.crew(),
                    "work_date": self.choice(DAYS),
                    "fetched_at": fetched_at,
                    **self.reply(body),
                }
            )
        return self.numbered(polls)

    def result(self, fetched_at):
        started = self.choice([fetched_at, NOW]) - timedelta(
            seconds=self.choice([-5, 0, 1, 600, 1200, 1201])
        )
        fields = {
            "mmid": self.choice([1, "n/a"]),
            "mrstatusid": self.choice([0, "0", 1, "1", 2, 3, "3", 3, 4, "4", "", None]),
            "mrscore": self.choice([9, " 9", None]),
            "mrscoreinpercent": self.choice(
                [0, 89, "90", 99, 100, 100, 101, "n/a", 2**31]
            ),
            "mrduration": self.choice([600, "", 1.5]),
            "mrstarttime": self.choice(
                [
                    started.isoformat(),
                    started.isoformat(),
                    None,
                    "",
                    "2024-13-01T00:00:00",
                ]
            ),
            "mrendtime": self.choice(
                [self.moment(1).isoformat(), self.moment(1).isoformat(), None, "n/a"]
            ),
        }
        return json.dumps(fields)

    def service_replies(self):
        def person():
            fields = {
                "personemail": self.choice(
                    ["a@staff.example", " b@staff.example", "c@staff.example", "", 5]
                )
            }
            fields["personid"] = self.choice(
                ["1", "2", " 3 ", str(LARGE_ID), "0", "id-1", "", None, 2]
            )
            return {"tpperson": self.choice(PERSONNEL_NUMBERS)}, json.dumps(
                self.choice([[fields]] * 4 + [[None, fields], fields])
            )

        def session():
            request = {"jp_id": self.randrange(14), "work_date": self.choice(DAYS)}
            return request, json.dumps(
                {"meid": self.choice([1, 2, 3, LARGE_ID, 0, "pending", "3"])}
            )

        def enrol():
            request = {
                "sdo_measure_id": self.choice([1, 2, 3, LARGE_ID]),
                "sdo_person_id": self.choice([1, 2, 3, LARGE_ID]),
            }
            return request, self.choice(
                [str(self.randrange(40)), f" {self.randrange(40)}\n", "limit reached"]
            )

        def status():
            request = {
                "jp_instructions_id": LARGE_ID + self.randrange(12),
                "sent_status": self.choice([3, 4]),
            }
            return request | {"sent_result": self.choice(["", "1", "-1"])}, self.choice(
                [RECEIPT_BODY] * 5 + [work_body()]
            )

        replies = []
        for builder, count in ((person, 30), (session, 30), (enrol, 30), (status, 350)):
            for request, body in (builder() for _ in range(count)):
                request_fields = {
                    name: self.maybe(value, 0.97) for name, value in request.items()
                }
                replies.append(
                    {
                        "kind": builder.__name__,
                        "fetched_at": self.moment(4),
                        **request_fields,
                        **self.reply(body),
                    }
                )
        for _ in range(170):
            enrolment_id = self.randrange(36)
            fetched_at = self.moment(self.choice([1, 1, 40])) - timedelta(
                hours=enrolment_id // 30 * 12
            )
            request_fields = {
                "kind": "result",
                "sdo_mmember_id": self.maybe(enrolment_id, 0.97),
                "fetched_at": fetched_at,
            }
            replies.append(request_fields | self.reply(self.result(fetched_at)))
        return self.numbered(replies)

    def settings_document(self, enabled_values):
        def build_group(name):
            codes = self.sample(["1", "1", " 2 ", "3", "0", "-1", "x", ""], 4)
            parts = elements(
                enabled=self.choice(enabled_values),
                time_zone=self.choice([3, "n/a", None]),
            )
            roads = "".join(
                elements(**{self.choice(["kod", "road"]): code}) for code in codes
            )
            return elements(
                **{
                    name: parts
                    + elements(dor=roads)
                    + self.choice(["", "<dor><kod>9</kod></dor>"])
                }
            )

        groups = self.choice(
            [
                build_group("group") + build_group("east"),
                "<group/>" + build_group("group") + build_group("group"),
            ]
        )
        server = self.choice(
            [
                "<server a='1'> x </server>",
                "<server>a<b/>b<!-- c --><![CDATA[<c>]]><b/> </server>",
                "",
            ]
        )
        sections = [
            elements(master=elements(enabled=self.choice(enabled_values)) + server),
            elements(work=elements(enabled=self.choice(enabled_values), groups=groups)),
            elements(
                learning=elements(enabled=self.choice(enabled_values), measure_group=1)
            ),
        ]
        return f"<settings>{self.choice(['', chr(10)]).join(sections)}</settings>"

    def settings_docs(self):
        versions = [{"docform_id": 10001, "fetched_at": NOW, "shablon": b"<settings>"}]
        versions += [
            {
                "docform_id": 10001,
                "fetched_at": NOW,
                "shablon": self.settings_document(["true"]).encode(),
            }
        ]
        versions += [{"docform_id": 7, "fetched_at": NOW, "shablon": None}]
        document_pool = [
            self.settings_document(["true", "true", "True", "false", None])
            for _ in range(5)
        ]
        document_pool += [
            "<r/>",
            "<r><work/><work><enabled>true</enabled></work></r>",
            "<форма><поле>до <b>1</b></поле></форма>",
        ]
        for raw in (self.choice(document_pool).encode() for _ in range(45)):
            raw = self.choice(
                [raw] * 12
                + [
                    b"\xef\xbb\xbf" + raw,
                    raw[:-2],
                    raw + b"junk",
                    raw.replace(b">", b">\xff", 1),
                    b"",
                ]
            )
            fetched_at = self.moment(2) - timedelta(days=1)
            versions.append(
                {
                    "docform_id": self.choice([10001, 1, 2, 3]),
                    "fetched_at": fetched_at,
                    "shablon": raw,
                }
            )
        return self.numbered(versions)

    def enterprises(self):
        codes = {
            1: (1, 900, 70),
            2: (2, 999, 70),
            3: (None, 950, 7),
            4: (3, 0, 10),
            LARGE_ID: (1, 950, 70),
            5: (1, None, 70),
        }
        return [
            {
                "pred_id": pred_id,
                "dor_kod": road,
                "vd_id": kind,
                "gr_id": group,
                **self.labels(),
                **self.audit(),
            }
            for pred_id, (road, kind, group) in codes.items()
        ]

    def crews(self):
        keys = {tuple(self.crew().items()) for _ in range(18)}
        return [
            {**dict(key), "podr_num": self.maybe(1), **self.labels(), **self.audit()}
            for key in sorted(keys)
        ]

    def staff(self):
        logins = [
            "Ivanov_I",
            "Ivanov_I_2",
            "Ivanov_I_01",
            "ivanov_I_1",
            "Ivanov_I_1_1",
            "_",
            "chehov_Yu_1",
            "Ivanov_I_0",
        ]
        return [
            {
                **{
                    name: self.maybe(text, 0.95)
                    for name, text in zip(
                        ("name", "first_name", "last_name"), self.names(), strict=True
                    )
                },
                **self.audit(),
                "pred_id": pred_id,
                "sotr_id": sotr_id,
                "podr_id": self.maybe(self.crew()["podr_id"], 0.95),
                "dol_id": self.maybe(1),
                "personid": self.maybe(self.choice(PERSON_IDS), 0.4),
                "login": self.maybe(self.choice(logins), 0.3),
                "email": self.maybe("old@staff.example", 0.2),
            }
            for pred_id, sotr_id in sorted(
                {(self.enterprise(), self.randrange(30)) for _ in range(90)}
            )
        ]

    def persons(self):
        return [
            {
                **self.crew(),
                "personal_id": personal_id,
                "fio": self.maybe(
                    self.choice([str, str, str.upper, " {}ь".format])(
                        " ".join(self.names())
                    ),
                    0.95,
                ),
                "person_id": self.choice(PERSON_IDS[:17] + [f"W{personal_id}"] * 10),
                "tpperson": self.maybe(self.choice(PERSONNEL_NUMBERS)),
                "sdo_person_id": self.maybe(self.choice([1, 2, LARGE_ID]), 0.4),
            }
            for personal_id in self.sample(range(60), 50)
        ]

    def job_types(self):
        return [
            {
                "jp_id": jp_id,
                "jpnum": f"JP{min(jp_id // 2, 6)}",
                "name": self.choice(
                    [None, "", "Осмотр & ремонт? 5+5% *~=/:", "🔧" * 300]
                ),
                "sdo_content_id": self.choice([None, 0, 5, 5, 5, LARGE_ID]),
                "sdo_content_designer": self.choice([1, 1, 2, 2, 3, None]),
            }
            for jp_id in self.sample(range(14), 12)
        ]

    def briefing_sessions(self):
        sessions = [
            {
                "jp_id": self.randrange(14),
                "sdo_measure_id": self.randrange(4),
                "date_end": NOW,
                "work_date": day,
            }
            for day in DAYS * 6
        ]
        return sessions + sessions[:3]

    def assignments(self):
        return [
            {
                "jp_instructions_id": LARGE_ID + id_offset,
                "jp_id": self.randrange(15),
                "personal_id": self.choice(
                    [1, 2, self.randrange(62), self.randrange(62)]
                ),
                "sdo_mmember_id": self.maybe(self.randrange(40)),
                "work_date": self.choice(
                    [*DAYS, *(date(2024, 1, self.randint(5, 13)) for _ in range(3))]
                ),
                "sdo_status_id": self.choice([None, None, 0, 0, 1, 3, 4]),
                "sdo_evaluation": self.maybe(self.choice([0, 100]), 0.4),
                "sdo_duration": self.maybe(self.randrange(-1, 900), 0.6),
                "sdo_time_begin_server": self.maybe(
                    ago(seconds=self.choice([5, 1200, 1200.9, 1201])), 0.4
                ),
            }
            for id_offset in self.sample(range(280), 220)
        ]

    def status_journal(self):
        rows = [
            {
                "jp_instructions_id": LARGE_ID + id_offset,
                "status_index": index,
                "status": self.choice([2, 3, 3, 4, 4]),
                "sdo_status_id": self.choice([None, 0, 1, 4, 4]),
                "date_set": self.moment(5),
                "date_sent": self.maybe(self.moment(5), 0.3),
            }
            for id_offset in range(150)
            for index in range(self.randrange(12 if id_offset < 12 else 3))
            if self.random() < 0.9
        ]
        high_index_rows = [
            {**row, "status_index": row["status_index"] * 30000 + 100}
            for row in rows[:25]
        ]
        return rows + high_index_rows + rows[:10]

    def all(self):
        names = """master_feed work_feed service_replies settings_docs enterprises crews staff persons job_types
            briefing_sessions assignments status_journal"""
        return {name: getattr(self, name)() for name in names.split()}
