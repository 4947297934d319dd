-- Calls to append to a text: give the form in which names are compared.
.regexp_replace('[\x{0300}-\x{036F}]', '', 'g')
.translate('áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑABCDEFGHIJKLMNOPQRSTUVWXYZ',
           'aaaaaeeeeiiiiooooouuuucnaaaaaeeeeiiiiooooouuuucnabcdefghijklmnopqrstuvwxyz')
.regexp_extract_all('[a-z0-9]+').list_aggregate('string_agg', ' ')
