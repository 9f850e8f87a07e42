"""Small synthetic FIX dictionaries covering edge cases, and exchange configs that use them."""

import json
import re

_FIELDS = """1:Account:STRING 6:AvgPx:PRICE 8:BeginString:STRING 9:BodyLength:LENGTH
    10:CheckSum:STRING 11:ClOrdID:STRING 14:CumQty:QTY 17:ExecID:STRING 31:LastPx:PRICE
    32:LastQty:QTY 34:MsgSeqNum:SEQNUM 35:MsgType:STRING 36:NewSeqNo:SEQNUM 37:OrderID:STRING
    38:OrderQty:QTY 39:OrdStatus:CHAR 43:PossDupFlag:BOOLEAN 44:Price:PRICE 49:SenderCompID:STRING
    50:SenderSubID:STRING 52:SendingTime:UTCTIMESTAMP 55:Symbol:STRING 56:TargetCompID:STRING
    58:Text:STRING 75:TradeDate:LOCALMKTDATE 78:NoAllocs:NUMINGROUP 79:AllocAccount:STRING
    80:AllocQty:QTY 95:RawDataLength:LENGTH 96:RawData:DATA 122:OrigSendingTime:UTCTIMESTAMP
    448:PartyID:STRING 452:PartyRole:INT 453:NoPartyIDs:NUMINGROUP 523:PartySubID:STRING
    552:NoSides:NUMINGROUP 555:NoLegs:STRING 627:NoHops:NUMINGROUP 628:HopCompID:STRING
    802:NoPartySubIDs:NUMINGROUP 5000:Edge:INT 5001:Dé$1&quot;s:STRING"""
_ENUM_FIELDS = """
    <field number="54" name="Side" type="CHAR">
      <value enum="1" description="BUY"/><value enum="2" description="SELL &amp; GO"/>
      <value enum="1" description="LISTED_TWICE"/><value enum="A"/>
    </field>
    <field number="5002" name="Untyped"/>"""

# Outline syntax: "!" marks a required member, "@" a component, and brackets a repeating group.
# Text, Account and the party tags each appear in several places within one message.
_HEADER = """BeginString! BodyLength! MsgType! SenderCompID! TargetCompID! SenderSubID MsgSeqNum!
    PossDupFlag SendingTime! OrigSendingTime NoHops[HopCompID]"""
_COMPONENTS = {
    "Terms": "@Instrument! Side! OrderQty Price @Dates",
    "Instrument": "Symbol!",
    "Dates": "TradeDate!",
    "Parties": "NoPartyIDs[@Party! NoPartySubIDs[PartySubID Text]]",
    "Party": "PartyID! PartyRole",
}
_SESSION_MESSAGES = {"0": "Text", "4": "NewSeqNo!", "5": "Text RawDataLength RawData"}
_APPLICATION_MESSAGES = {
    "D": "ClOrdID! @Terms! @Parties Account NoAllocs[AllocAccount! AllocQty Text] Text Symbol Edge",
    "8": "OrderID! ClOrdID ExecID! OrdStatus! @Terms LastQty LastPx CumQty AvgPx "
    "Dé$1&quot;s Untyped",
    "AE": "@Parties NoSides![Side Account @Parties] Account NoLegs[NoAllocs[AllocAccount] Price]",
}


def dictionary_xml(version, messages, header=_HEADER, fields=_FIELDS, components=None):
    protocol_type, major, minor = version.split(".")
    definitions = (definition.split(":") for definition in fields.split())
    sections = {
        "header": _outline_to_xml(header),
        "trailer": _outline_to_xml("CheckSum!"),
        "messages": "".join(
            f'<message name="Type{key}" msgtype="{key}" msgcat="app">{_outline_to_xml(outline)}</message>'
            for key, outline in messages.items()
        ),
        "components": "".join(
            f'<component name="{name}">{_outline_to_xml(outline)}</component>'
            for name, outline in (components or _COMPONENTS).items()
        ),
        "fields": _ENUM_FIELDS
        + "".join(
            '<field number="{}" name="{}" type="{}"/>'.format(*field)
            for field in definitions
        ),
    }
    content = "\n".join(f"<{name}>{text}</{name}>" for name, text in sections.items())
    return (
        f'<fix type="{protocol_type}" major="{major}" minor="{minor}">{content}</fix>'
    )


def dictionary_files():
    base_xml = dictionary_xml("FIX.4.4", _SESSION_MESSAGES | _APPLICATION_MESSAGES)
    revised_xml = dictionary_xml(
        "FIX.4.4",
        {
            "0": "Text! Novelty",
            "D": _APPLICATION_MESSAGES["D"] + " Novelty",
            "8": _APPLICATION_MESSAGES["8"],
            "Z": "Text",
        },
        fields=_FIELDS.replace("AvgPx:PRICE", "AvgPx:STRING") + " 7001:Novelty:STRING",
    ).replace('name="Account"', 'name="Client"')
    renamed_fields = _FIELDS.replace("SenderSubID:STRING", "Trader:INT")
    application_xml = dictionary_xml(
        "FIX.5.0", _APPLICATION_MESSAGES | {"0": "Trader! Edge"}, "", renamed_fields
    )
    nested_components = {f"Level{n}": f"@Level{n + 1}!" for n in range(40)} | {
        "Level40": "Text!"
    }
    xml_by_path = {
        "/dict/alpha.xml": "\ufeff<?xml version='1.0' encoding='utf-8'?>" + base_xml,
        "/dict/alpha.xml.next": revised_xml,
        "/dict/copy.xml": base_xml,
        "/dict/copy.xml.next": base_xml[:-9],
        "/dict/transport.xml": dictionary_xml("FIXT.1.1", _SESSION_MESSAGES),
        "/dict/application.xml": application_xml,
        "/dict/application.xml.next": application_xml,
        "/dict/deep.xml": dictionary_xml(
            "FIX.4.4", {"0": "@Level0!"}, components=nested_components
        ),
        "/dict/bare.xml": '<fix major="4"/>',
        "/dict/empty.xml": "",
        "/dict/trailing.xml": base_xml + "<more/>",
        "/dict/declared.xml": '<?xml version="1.0" encoding="ISO-8859-1"?>' + base_xml,
        "/dict/root.xml": '<FIX major="4"/>',
        "/dict/major.xml": '<fix minor="4"/>',
        "/dict/undefined.xml": dictionary_xml("FIX.4.4", {"0": "text"}),
        "/dict/no_component.xml": dictionary_xml("FIX.4.4", {"0": "NoHops[@Absent]"}),
        "/dict/cycle.xml": dictionary_xml(
            "FIX.4.4", {}, components={"A": "NoHops[@B]", "B": "@A"}
        ),
        "/dict/tag_twice.xml": dictionary_xml(
            "FIX.4.4", {}, fields=_FIELDS + " 58:Note:STRING"
        ),
        "/dict/name_twice.xml": dictionary_xml(
            "FIX.4.4", {}, fields=_FIELDS + " 59:Text:STRING"
        ),
        "/dict/type_twice.xml": base_xml.replace('msgtype="4"', 'msgtype="0"'),
    }
    files = {path: text.encode() for path, text in xml_by_path.items()}
    files["/dict/latin.xml"] = base_xml.encode("latin-1")
    files["/dict/wide.xml"] = '<fix major="4"/>'.encode("utf-16-le")
    return files


def config_json(
    name, transport="/dict/alpha.xml", application=None, target=None, **source
):
    lower_name = name.lower()
    return json.dumps(
        {
            "exchange": {"name": f" {lower_name}\t"},
            "fix_protocol": {
                "version": "5.0SP2" if application else "4.4",
                "dictionary_mode": "dual" if application else "single",
                "transport_dictionary_path": transport,
                "application_dictionary_path": application or "/dict/ignored.xml",
            },
            "source": {
                "format": "text",
                "path": f"/landing/{lower_name}/*/*",
                **source,
            },
            "target": {
                "catalog": "spark_catalog",
                "schema": "made_up",
                "table": f"{lower_name}_messages",
                "quarantine_table": f"{lower_name}_quarantine",
                **(target or {}),
            },
            "unknown": [1, 2],
        }
    )


def configs():
    dual_paths = "/dict/transport.xml", " /dict/application.xml\n"
    partition_by_file = {"partition_columns": ["fileName"]}
    return {
        "VELDRA": config_json(
            "VELDRA", target=partition_by_file, file_glob_pattern="*.l?g"
        ),
        "VELDRA_DC": config_json("VELDRA_DC", format="csv", csv_fix_column=" _c2 "),
        "MARVOX": config_json(
            "MARVOX", *dual_paths, format="csv", file_glob_pattern="*.csv"
        ),
        "O'Dual": config_json(
            "DUAL", *dual_paths, {"write_mode": "overwrite"} | partition_by_file
        ),
        "LATIN": config_json("LATIN", "/dict/copy.xml", encoding="ISO-8859-1"),
        "DEEP": config_json("DEEP", "/dict/deep.xml", target={"catalog": ""}),
        "BARE": config_json("BARE", "/dict/bare.xml"),
        "CYCLIC": config_json("CYCLIC", "/dict/cycle.xml"),
        "HALF": config_json("HALF", "/dict/transport.xml", "/dict/absent.xml"),
        "UNSET": config_json("UNSET", target={"quarantine_table": " "}),
        "CUT": config_json("CUT")[:-1],
        "LIST": "[]",
    }


def _outline_to_xml(outline):
    def token_to_xml(match):
        if match[0] == "]":
            return "</group>"
        element = "component" if match[1] else "group" if match[4] else "field"
        attributes = f'name="{match[2]}" required="{"Y" if match[3] else "N"}"'
        return f"<{element} {attributes}{'' if match[4] else '/'}>"

    return re.sub(r"\]|(@?)([^\s!\[\]]+)(!?)(\[?)", token_to_xml, outline)
