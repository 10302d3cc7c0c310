"""Terminal log constants: application names, log levels, messages and startup metadata fields."""

from boothlog.functions.text import MessageField

VOTING_APPLICATION = "VOTA"
SETUP_APPLICATION = "GAP"
# Simulated votes log the same messages as real votes, but under a different application.
ELECTION_APPLICATIONS = (VOTING_APPLICATION, SETUP_APPLICATION)

ALERT_LEVEL = "ALERTA"
ERROR_LEVEL = "ERRO"

# Old firmware writes this in place of the terminal's serial number.
PLACEHOLDER_SERIAL = "99999999"

# Log messages keyed by vote step, in the order the steps occur.
STEP_MESSAGES = {
    "AWAIT": "Aguardando digitação do título",
    "TYPED": "Título digitado pelo mesário",
    "ATTEMPT1": "Solicita digital. Tentativa [1] de [4]",
    "ATTEMPT2": "Solicita digital. Tentativa [2] de [4]",
    "ATTEMPT3": "Solicita digital. Tentativa [3] de [4]",
    "ATTEMPT4": "Solicita digital. Tentativa [4] de [4]",
    "MANUAL": "Solicitação de dado pessoal do eleitor para habilitação manual",
    "ENABLED": "Eleitor foi habilitado",
    "DONE": "O voto do eleitor foi computado",
}
ATTEMPT_STEPS = ("ATTEMPT1", "ATTEMPT2", "ATTEMPT3", "ATTEMPT4")

# The phases of a vote, in order: voter ID entry, identification, ballot casting.
PHASE_STEPS = {
    "DIGITACAO": ("AWAIT", "TYPED"),
    "BIOMETRIA": (*ATTEMPT_STEPS, "MANUAL", "ENABLED"),
    "VOTO": ("DONE",),
}

# Metadata that a terminal logs on every startup.
MODEL_ANNOUNCEMENT = MessageField(
    "modelo_urna", "Modelo de Urna", "Modelo de Urna: (.*)"
)
ANNOUNCEMENTS = (
    MODEL_ANNOUNCEMENT,
    MessageField("municipio", "Município", "Município: ([0-9]+)"),
    MessageField("zona", "Zona", "Zona Eleitoral: ([0-9]+)"),
    MessageField("secao", "Seção Eleitoral", "Seção Eleitoral: ([0-9]+)"),
    MessageField("turno", "Turno", "Turno da UE: ([0-9]+)"),
)

# The same metadata, extracted as free text for the log header.
HEADER_FIELDS = (
    MessageField("modelo", "Modelo de Urna", "Modelo de Urna: (.*)"),
    MessageField("turno", "Turno da UE", "Turno da UE: (.*)"),
    MessageField("municipio", "Município", "Município: (.*)"),
    MessageField("zona", "Zona", "Zona Eleitoral: (.*)"),
    MessageField("secao", "Seção", "Seção Eleitoral: (.*)"),
)

OPENING_MESSAGE = "Recepção de eleitores aberta"
CLOSING_MESSAGE = "Recepção de eleitores encerrada"
OPENING_REPORT_MESSAGE = "Relatório de abertura impresso"

# Messages logged during terminal setup and after the result is stored.
LOAD_PATTERN = "Pacote ([0-9]+) conferido, [0-9]+ arquivos"
SEAL_PATTERN = "Lacre ([0-9]+) aplicado"
SELF_TEST_MESSAGES = tuple(
    f"Autoteste de {component} concluído"
    for component in ("teclado", "leitor", "tela", "áudio")
)
RESULT_PATTERN = "Resultado gravado na mídia ([0-9]+)"

# Reasons for a voter identification ending without a vote.
REFUSAL_MESSAGES = {
    "not_found": "Documento não consta do caderno",
    "cancelled": "Atendimento cancelado pela mesa",
}

BATTERY_MESSAGE = "Alimentação pela bateria"
MAINS_MESSAGE = "Alimentação pela rede"

# These prefixes are followed by a number: the office, match score or fault code.
CHOICE_PREFIX = "Escolha registrada para o cargo "
READING_ACCEPTED_PREFIX = "Leitura aceita, escore "
READING_REFUSED_PREFIX = "Leitura recusada, escore "
SENSOR_FAULT_PREFIX = "Sensor sem resposta"
