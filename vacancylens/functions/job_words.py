"""Job title vocabulary in six languages, without accents. Each English term maps to its synonyms and translations."""

# Seniority levels in order of precedence. A title is assigned the first level that matches.
LEVELS = {
    "intern": (
        "internship",
        "stage",
        "stagiaire",
        "alternance",
        "alternant",
        "werkstudent",
        "praktik",
        "praktikum",
        "praktikant",
        "stagista",
        "tirocinio",
        "tirocinante",
        "stagiair",
        "becario",
        "becaria",
        "practicas",
    ),
    "junior": (
        "jr",
        "graduate",
        "trainee",
        "entry level",
        "debutant",
        "berufseinsteiger",
        "neolaureato",
        "starter",
    ),
    "lead": ("principal", "leitender", "leitende", "coordinatore", "lider"),
    "senior": (
        "sr",
        "confirme",
        "experimente",
        "erfahrener",
        "erfahrene",
        "esperto",
        "ervaren",
    ),
    "mid": ("medior", "middle", "semi senior"),
}

# False positives: phrases in which a listed term has an unrelated meaning.
MISLEADING_PHRASES = ("early stage", "late stage")

# Job nouns. Feminine forms ending in -e or -in don't need their own entries.
JOB_NOUNS = {
    "analyst": (
        "analytiker",
        "analista",
        "analist",
        "charge d etudes",
        "chargee d etudes",
    ),
    "engineer": ("ingenieur", "ingegnere", "ingeniero", "ingeniera"),
    "scientist": (
        "scientifique",
        "wissenschaftler",
        "scienziato",
        "wetenschapper",
        "cientifico",
        "cientifica",
    ),
    "statistician": ("statisticien", "statistiker", "statisticus"),
    "developer": (
        "developpeur",
        "entwickler",
        "sviluppatore",
        "ontwikkelaar",
        "desarrollador",
    ),
    "consultant": ("berater", "consulente", "adviseur", "consultor"),
    "architect": ("architekt", "architetto", "arquitecto"),
    "specialist": ("spezialist", "specialista", "especialista"),
    "controller": ("controleur", "controllore", "controlador"),
    "administrator": ("administrateur", "amministratore", "beheerder", "administrador"),
    "clerk": (
        "operateur",
        "operatrice",
        "sachbearbeiter",
        "erfasser",
        "impiegato",
        "addetto",
        "medewerker",
        "administrativo",
        "grabador",
    ),
}

# Leadership nouns. "head" always implies managing people, whereas a "manager" may manage a product instead.
LEADER_NOUNS = {
    "manager": ("responsable", "chef", "cheffe", "responsabile", "gerente"),
    "head": ("director", "directeur", "leiter", "direttore", "leider", "hoofd", "jefe"),
}

# Fields of work.
FIELDS = {
    "data": ("donnees", "daten", "dati", "gegevens", "datos"),
    "data platform": (
        "plateforme de donnees",
        "datenplattform",
        "piattaforma dati",
        "dataplatform",
        "plataforma de datos",
    ),
    "data entry": ("saisie", "inserimento dati", "gegevensinvoer"),
    "analytics": ("analytique", "analitica"),
    "machine learning": ("ml",),
    "business": (
        "affaires",
        "metier",
        "fonctionnel",
        "fach",
        "geschafts",
        "aziendale",
        "funzionale",
        "bedrijfs",
        "negocio",
        "negocios",
        "funcional",
    ),
    "business intelligence": ("bi", "decisionnel", "inteligencia de negocio"),
    "reporting": ("berichtswesen", "reportistica", "rapportage", "informes"),
    "insight": ("insights", "connaissance client"),
    "statistical": (
        "statistique",
        "statistiques",
        "statistico",
        "statistisch",
        "estadistico",
    ),
    "quantitative": (
        "quant",
        "quantitatif",
        "quantitativer",
        "quantitativo",
        "kwantitatief",
        "cuantitativo",
    ),
    "finance": (
        "financial",
        "financier",
        "financiere",
        "finanz",
        "finanziario",
        "finanziaria",
        "financieel",
        "financiero",
        "financiera",
    ),
    "risk": ("risques", "risiko", "rischi", "rischio", "risico", "riesgos"),
    "pricing": ("tarification", "preis", "prezzi", "prijs", "precios"),
    "marketing": (),
    "lead generation": (),
    "sales": ("ventes", "vertriebs", "vendite", "verkoop", "ventas"),
    "crm": (),
    "web": (),
    "product": ("produit", "produkt", "prodotto", "producto"),
    "project": ("projet", "projekt", "progetto", "proyecto"),
    "process": ("processus", "prozess", "processi", "processo", "proces", "procesos"),
    "change": ("changement", "cambiamento", "verander", "cambio"),
    "systems": ("system", "systemes", "sistemi", "systeem", "sistemas"),
    "software": ("logiciel",),
    "security": ("securite", "sicherheits", "sicurezza", "beveiligings", "seguridad"),
}
