"""Reference FIX dictionary loader and recursive descent message parser."""

import re
from collections import namedtuple
from xml.etree import ElementTree

from tests.plain import wire

Field = namedtuple("Field", "tag name fix_type codes")
Member = namedtuple("Member", "scope field components groups required is_count")
Parsed = namedtuple("Parsed", "fault document", defaults=[None])


class ValidationError(Exception):
    """Raised when a dictionary fails to load or a message fails validation."""


class Dictionary:
    def __init__(self, content):
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            raise ValidationError("BAD_ENCODING") from None
        encoding_match = re.match(r"""<\?xml[^>]*encoding=["'](.*?)["']""", text)
        if encoding_match and encoding_match[1].lower() != "utf-8":
            raise ValidationError("BAD_ENCODING")
        try:
            root = ElementTree.fromstring(text if "\0" not in text else "")
        except ElementTree.ParseError:
            raise ValidationError("MALFORMED_XML") from None
        if root.tag != "fix":
            raise ValidationError("BAD_ROOT")
        if "major" not in root.attrib:
            raise ValidationError("NO_MAJOR")
        self.version = (
            f"{root.get('type', 'FIX')}.{root.get('major')}.{root.get('minor', '0')}"
        )
        self._index(root, "fields/field", "number")
        self.fields = {
            name: Field(
                element.get("number"),
                name,
                element.get("type"),
                element.findall("value"),
            )
            for name, element in self._index(root, "fields/field", "name").items()
        }
        self.components = self._index(root, "components/component", "name")
        self.messages = self._index(root, "messages/message", "msgtype")
        for name, component in self.components.items():
            list(self._expand("component", component, (name,)))
        self.envelope = [
            member
            for scope in ("header", "trailer")
            for member in self._expand(scope, root.findall(f"{scope}/*"))
        ]
        self.members = {
            key: list(self._expand("message", m)) for key, m in self.messages.items()
        }

    @staticmethod
    def _index(root, path, attribute):
        elements_by_key = {
            element.get(attribute): element for element in root.findall(path)
        }
        if len(elements_by_key) < len(root.findall(path)):
            raise ValidationError("BAD_DEFINITION")
        return elements_by_key

    def _expand(self, scope, elements, components=(), groups=(), parent_required=True):
        for element in elements:
            name = element.get("name")
            required = parent_required and element.get("required") == "Y"
            if element.tag == "component":
                if name in components or name not in self.components:
                    raise ValidationError("BAD_DEFINITION")
                component = self.components[name]
                yield from self._expand(
                    scope, component, (*components, name), groups, required
                )
                continue
            if name not in self.fields:
                raise ValidationError("BAD_DEFINITION")
            field = self.fields[name]
            yield Member(
                scope, field, components, groups, required, element.tag == "group"
            )
            yield from self._expand(scope, element, components, (*groups, field), False)


class Protocol:
    def __init__(self, paths, dictionaries):
        self.dictionaries = dictionaries
        self.version = dictionaries[0].version
        layers = ["all"] if len(paths) == 1 else ["transport", "application"]
        self.types, self.members = {}, {}
        for layer, path, dictionary in zip(layers, paths, dictionaries):
            for msg_type, message in dictionary.messages.items():
                self.types[msg_type] = (
                    message.get("name"),
                    message.get("msgcat"),
                    layer,
                    path,
                )
                self.members[msg_type] = (
                    dictionaries[0].envelope + dictionary.members[msg_type]
                )
        self.defined = {field.tag for d in dictionaries for field in d.fields.values()}

    def fields(self, msg_type):
        return {
            member.field.tag: member.field
            for member in reversed(self.members[msg_type])
        }

    def required(self, msg_type):
        return {
            member.field.tag for member in self.members[msg_type] if member.required
        }

    def parse(self, text, encoding="utf-8"):
        if error := wire.find_framing_error(text, self.version, encoding):
            return Parsed(error)
        msg_type = wire.tag(text, 35)
        pairs = wire.fields(text)
        if msg_type not in self.types:
            return Parsed("UNKNOWN_MSGTYPE")
        fields = self.fields(msg_type)
        if any(tag not in fields for tag, _ in pairs):
            return Parsed("UNKNOWN_TAG")
        try:
            document = self._object(remaining := list(pairs), msg_type, ())
        except ValidationError:
            return Parsed("BAD_STRUCTURE")
        if remaining:
            return Parsed("BAD_STRUCTURE")
        if self.required(msg_type) - {tag for tag, _ in pairs}:
            return Parsed("MISSING_REQUIRED")
        if any(
            wire.TYPE_PARSERS.get(fields[tag].fix_type, str)(value) is None
            for tag, value in pairs
        ):
            return Parsed("BAD_TYPE")
        return Parsed(None, document)

    def _level(self, msg_type, group_path):
        return [
            m
            for m in self.members[msg_type]
            if tuple(g.tag for g in m.groups) == group_path
        ]

    def _object(self, pairs, msg_type, group_path):
        """Consume the fields of the message, or of one repeating group entry at ``group_path``."""
        members = self._level(msg_type, group_path)
        fields = self.fields(msg_type)
        parsed = {}
        while pairs and pairs[0][0] in [member.field.tag for member in members]:
            if group_path and parsed and pairs[0][0] == members[0].field.tag:
                break
            tag, value = pairs.pop(0)
            if fields[tag].name in parsed:
                raise ValidationError
            if any(member.is_count and member.field.tag == tag for member in members):
                declared_count, value, child_path = (
                    wire.integer(value),
                    [],
                    (*group_path, tag),
                )
                delimiters = [
                    member.field.tag for member in self._level(msg_type, child_path)[:1]
                ]
                while pairs and pairs[0][0] in delimiters:
                    value.append(self._object(pairs, msg_type, child_path))
                if declared_count != len(value):
                    raise ValidationError
            parsed[fields[tag].name] = value
        return parsed
