-- A text without Unicode white space at either end.
regexp_replace($it, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
