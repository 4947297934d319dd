-- A call to append to a text: removes white space of any kind from both ends.
.regexp_replace('^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
