-- The nine messages of a vote, with their short names and phases.
SELECT * FROM (VALUES
    ('AWAIT', 1, 'DIGITACAO', 'Aguardando digitação do título'),
    ('TYPED', 1, 'DIGITACAO', 'Título digitado pelo mesário'),
    ('ATTEMPT1', 2, 'BIOMETRIA', 'Solicita digital. Tentativa [1] de [4]'),
    ('ATTEMPT2', 2, 'BIOMETRIA', 'Solicita digital. Tentativa [2] de [4]'),
    ('ATTEMPT3', 2, 'BIOMETRIA', 'Solicita digital. Tentativa [3] de [4]'),
    ('ATTEMPT4', 2, 'BIOMETRIA', 'Solicita digital. Tentativa [4] de [4]'),
    ('MANUAL', 2, 'BIOMETRIA', 'Solicitação de dado pessoal do eleitor para habilitação manual'),
    ('ENABLED', 2, 'BIOMETRIA', 'Eleitor foi habilitado'),
    ('DONE', 3, 'VOTO', 'O voto do eleitor foi computado')
) AS messages(step, phase_no, phase, operation)
