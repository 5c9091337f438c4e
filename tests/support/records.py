"""A TFRecord reader and writer independent of the library, using a bitwise CRC and Google's protobuf runtime."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from pathlib import Path

from google.protobuf import (
    descriptor_pb2,
    descriptor_pool,
    message_factory,
    text_format,
)

# Protobuf schema for tf.train.Example.
_DESCRIPTOR = """
name: "example.proto" syntax: "proto3"
message_type { name: "BytesList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "FloatList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Int64List" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes_list" number: 1 type: TYPE_MESSAGE type_name: "BytesList" oneof_index: 0 }
  field { name: "float_list" number: 2 type: TYPE_MESSAGE type_name: "FloatList" oneof_index: 0 }
  field { name: "int64_list" number: 3 type: TYPE_MESSAGE type_name: "Int64List" oneof_index: 0 }
}
message_type {
  name: "Entry"
  field { name: "key" number: 1 type: TYPE_STRING }
  field { name: "value" number: 2 type: TYPE_MESSAGE type_name: "Feature" }
}
message_type {
  name: "Features" field { name: "feature" number: 1 label: LABEL_REPEATED type: TYPE_MESSAGE type_name: "Entry" }
}
message_type { name: "Example" field { name: "features" number: 1 type: TYPE_MESSAGE type_name: "Features" } }
"""
_POOL = descriptor_pool.DescriptorPool()
_POOL.Add(text_format.Parse(_DESCRIPTOR, descriptor_pb2.FileDescriptorProto()))
Example = message_factory.GetMessageClass(_POOL.FindMessageTypeByName("Example"))


def masked_crc(data: bytes) -> bytes:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    crc ^= 0xFFFFFFFF
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + masked_crc(length) + payload + masked_crc(payload)


def serialise_example(fields: dict) -> bytes:
    example = Example()
    for name, value in fields.items():
        raw_values = value if isinstance(value, list) else [value]
        values = [
            element.encode() if isinstance(element, str) else element
            for element in raw_values
        ]
        kind = {bytes: "bytes_list", float: "float_list", int: "int64_list"}[
            type(values[0])
        ]
        getattr(example.features.feature.add(key=name).value, kind).value.extend(values)
    return example.SerializeToString()


def parse_example(payload: bytes) -> dict:
    """Parse a serialised Example into a dict of features, unwrapping single-element lists."""
    fields = {}
    for entry in Example.FromString(payload).features.feature:
        raw_values = getattr(entry.value, entry.value.WhichOneof("kind")).value
        values = [
            value.decode() if isinstance(value, bytes) else value
            for value in raw_values
        ]
        fields[entry.key] = values[0] if len(values) == 1 else values
    return fields


def read_payloads(records_dir: Path) -> Iterator[bytes]:
    for file in records_dir.glob("part-*"):
        data = file.read_bytes()
        while data:
            payload = data[12 : 12 + struct.unpack("<Q", data[:8])[0]]
            assert data.startswith(frame(payload))
            yield payload
            data = data[len(payload) + 16 :]
