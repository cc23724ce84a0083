-- raw_bytes as ISO-8859-1, where each byte is its own code point.
array_to_string(
    list_transform(regexp_extract_all(hex(raw_bytes), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), '')
