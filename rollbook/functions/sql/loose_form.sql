nullif(regexp_replace(replace(replace(
    translate($arg, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    'learner#', ''), 'opportunity#', ''), '[^\p{L}\p{Nd}]', '', 'g'), '')
