SELECT *
FROM (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'),
        ('men', 'man'), ('ies', 'y')
) AS endings (plural, singular)
