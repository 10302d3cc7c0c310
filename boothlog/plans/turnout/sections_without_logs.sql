WITH expected AS (SELECT *, unnest([1, 2]) AS turno FROM polling_sections)
SELECT section_id, turno, uf, municipio, zona, secao, registered_voters
FROM expected e
ANTI JOIN (SELECT * FROM ${extract_votes} WHERE operation = 'O voto do eleitor foi computado') v
    ON v.turno = e.turno::VARCHAR AND v.uf = e.uf AND v.zona = e.zona AND v.secao = e.secao
