"""Generate valid and corrupted synthetic FIX messages from a dictionary."""

from datetime import datetime, timedelta
from random import Random

from tests.plain.wire import SOH, build_message

# Use a small set of IDs and of timestamps around one midnight, so that duplicates, ties and
# window boundary cases are common.
_MIDNIGHT = datetime(2025, 3, 9)
_OFFSET_SECONDS = [
    -400,
    -280,
    -159.999,
    -61,
    -60,
    -1.000001,
    -1,
    0,
    0,
    0.5,
    59,
    60,
    60.000001,
    180,
    9000,
]
_TEXTS = [
    *['say "hi"', "a\\b\\\\", "x=y=", "café 漢 😀", "tab\there\x02"],
    *["a,b", "a|b", "$1", " ", "10=1"],
]
_FIELD_CHOICES = {
    "SenderCompID": ["A", "B"],
    "TargetCompID": ["A", "B"],
    "ClOrdID": ["C1", "C2", "C3"],
    "OrderID": [f"O{n}" for n in range(25)],
    "ExecID": [f"E{n}" for n in range(30)],
    "OrdStatus": list("012458"),
    "Symbol": ["ZN", "ZN", "zn", "CL"],
    "Side": list("1125aA"),
    "Account": ["AC1", "AC2"],
    "STRING": _TEXTS,
    "BOOLEAN": ["Y", "N"],
    "SEQNUM": [*map(str, range(40)), "007", "-3", "70000", "999999999999999999"],
    "INT": ["1", "03", "-12"],
    "LENGTH": ["0", "3"],
    "QTY": ["1", "1.0", "2.50", "0", "-1", "0.00000001", "300"],
    "PRICE": ["10", "10.000", "-0.25", "0", "99.12345678"],
    "LOCALMKTDATE": ["20240229", "00010101", "20001231"],
}
_MALFORMED_VALUES = [
    *[
        "abc",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1.123456789",
        "1234567890123456789",
        " 1",
        "٣",
        "y",
    ],
    *["20250229", "19000229", "00000101", "20250101-24:00:00", "20250101-23:59:60"],
    "20250101-00:00:00.1",
]
_NOISE_LINES = [
    *[
        "",
        " \t",
        SOH,
        "session opened",
        "8=FIX.4.4",
        f"8=FIX.4.4{SOH}9=5{SOH}10=0{SOH}",
        "=",
        "|",
    ],
    f"135=x{SOH}035=y{SOH}{SOH}35={SOH}49{SOH}=7{SOH}34=1{SOH}34=2",
    f"95=x{SOH}96=a{SOH}95=2{SOH}96=é{SOH}",
    f"95=999999999999{SOH}96=a{SOH}",
    f"195=1{SOH}96=a{SOH}",
]


class MessageGenerator:
    """A seeded, reproducible message generator for one protocol."""

    def __init__(self, protocol, seed):
        self.protocol = protocol
        self.random = Random(seed)

    def value(self, name, fix_type=None):
        if fix_type == "UTCTIMESTAMP":
            timestamp = _MIDNIGHT + timedelta(
                seconds=self.random.choice(_OFFSET_SECONDS)
            )
            text = timestamp.strftime("%Y%m%d-%H:%M:%S.%f")
            return text.removesuffix("000").removesuffix(".000")
        return self.random.choice(
            _FIELD_CHOICES.get(name) or _FIELD_CHOICES.get(fix_type, _TEXTS)
        )

    def body(self):
        """Generate the fields between BodyLength and CheckSum. The result is very likely valid."""
        msg_types = [*self.protocol.types, "D", "8", "8"]
        msg_type = self.random.choice(
            [t for t in msg_types if t in self.protocol.types]
        )
        return [("35", msg_type), *self._level(msg_type, ())]

    def revalued(self, body):
        """Return a copy of the body with one value resampled; it may be unchanged or invalid."""
        index = self.random.randrange(len(body))
        value = self.random.choice(
            [*_TEXTS, *_MALFORMED_VALUES[:5], *"0123Y", *[body[index][1]] * 20]
        )
        return [*body[:index], (body[index][0], value), *body[index + 1 :]]

    def any_line(self):
        """Generate a log line that is a valid message about half the time."""
        body = self.body()
        version = self.protocol.version
        draw = self.random.random()
        if draw < 0.5:
            return build_message(version, body)
        if draw < 0.85:
            return build_message(version, self._altered(body))
        return self._damaged(build_message(version, body), body)

    def _level(self, msg_type, group_path):
        fields_by_tag = self.protocol.fields(msg_type)
        blocks = {}
        for member in self.protocol.members[msg_type]:
            tag = member.field.tag
            if tuple(group.tag for group in member.groups) != group_path or tag in (
                "8",
                "9",
                "35",
                "10",
            ):
                continue
            probability = 0.15 if member.scope == "header" else 0.7
            if (
                member.required
                or (group_path and not blocks)
                or self.random.random() < probability
            ):
                blocks[tag] = [
                    (
                        tag,
                        self.value(
                            fields_by_tag[tag].name, fields_by_tag[tag].fix_type
                        ),
                    )
                ]
                if member.is_count:
                    count = self.random.choice([0, 1, 1, 2, 3])
                    entries = (
                        self._level(msg_type, (*group_path, tag)) for _ in range(count)
                    )
                    blocks[tag] = sum(
                        entries, [(tag, f"{count:0{self.random.choice([1, 2])}}")]
                    )
        first, *rest = list(blocks.values()) or [[]]
        self.random.shuffle(rest)
        return sum(rest, first)

    def _altered(self, body):
        index, target = (self.random.randrange(1, len(body)) for _ in range(2))
        remaining = body[:index] + body[index + 1 :]
        unexpected_field = self.random.choice(
            [
                ("7001", "new"),
                ("7002", "Y"),
                ("7003", self.value("QTY")),
                ("80", "1"),
                ("999", "x"),
            ]
        )
        count_indices = [
            n
            for n, (tag, _) in enumerate(body)
            if tag in ("78", "453", "552", "555", "802")
        ]
        count_index = self.random.choice(count_indices or [index])
        return self.random.choice(
            [
                remaining,
                remaining[:target] + [body[index]] + remaining[target:],
                body[:target] + [body[index]] + body[target:],
                body[:index] + [body[index]] + body[index:],
                body[:index]
                + [(body[index][0], self.random.choice(_MALFORMED_VALUES))]
                + body[index + 1 :],
                body[:count_index]
                + [(body[count_index][0], self.random.choice("0123"))]
                + body[count_index + 1 :],
                body[:index] + [unexpected_field] + body[index:],
                [("35", self.random.choice("dZ")), *body[1:]],
                [*body, ("95", "7"), ("96", f"a{SOH}58=é")],
            ]
        )

    def _damaged(self, message, body):
        offset = self.random.randrange(len(message))
        return self.random.choice(
            [
                message[:offset],
                message[:offset] + "7" + message[offset + 1 :],
                message[:offset] + message[offset + 1 :],
                message.replace(SOH, "|"),
                message.replace(SOH, "\\x01"),
                message + self.random.choice([" ", SOH, message]),
                message[:-4] + message[-3:],
                build_message("FIX.4.2", body),
                self.random.choice(_NOISE_LINES),
                self.random.choice(_NOISE_LINES),
            ]
        )
