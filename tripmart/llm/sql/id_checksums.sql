-- The CRC-32 of each id's digits, bit by bit. 3988292384 is its polynomial, reflected.
SELECT doc_id,
       xor(4294967295, list_reduce(
           flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)]
                    FOR digit IN string_split(doc_id::VARCHAR, '')]),
           lambda crc, next: xor(crc >> 1, 3988292384 * (xor(crc, next) & 1)),
           4294967295
       )) AS checksum
FROM documents
