-- The five announced values, with the keyword that guards each pattern.
SELECT * FROM (VALUES
    ('modelo_urna', 'Modelo de Urna', 'Modelo de Urna: (.*)'),
    ('municipio', 'Município', 'Município: ([0-9]+)'),
    ('zona', 'Zona', 'Zona Eleitoral: ([0-9]+)'),
    ('secao', 'Seção Eleitoral', 'Seção Eleitoral: ([0-9]+)'),
    ('turno', 'Turno', 'Turno da UE: ([0-9]+)')
) AS tags(tag, keyword, pattern)
