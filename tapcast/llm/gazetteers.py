"""Gazetteers for the PII labelers. Entries are separated by whitespace."""

# Common English, German, French and Spanish names.
GIVEN_NAMES = """
    alejandro alice amanda ana andreas andrew anna antoine antonio barbara brian camille carlos carmen catherine
    charles christopher claire daniel david diego elena elizabeth emily emma francisco françois george hans helen
    isabel jacques james jane javier jean jennifer jessica john jorge joseph josé juan julia jürgen karen klaus
    laura linda lisa lucía luis lukas manuel margaret maria marie mary maría matthew michael michel miguel monika
    nathalie nicolas olivia pablo patricia paul pedro peter petra philippe pierre richard robert sabine sarah
    sophie stefan steven susan thomas ursula william wolfgang
"""
SURNAMES = """
    anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia garcía gonzález
    gómez harris hernández hoffmann jackson johnson jones laurent lee lefebvre leroy lewis lópez martin martínez
    meyer miller moore moreau müller petit pérez robinson rodríguez schmidt schneider schulz smith sánchez taylor
    thompson wagner walker weber williams wilson
"""
TITLES = "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"

# Words that mark a capitalised phrase as a non-person entity, such as an organisation or a place.
INSTITUTIONS = """
    airport avenue bank center city college commons company corporation foundation group hospital hotel inc
    institute library license ltd museum park press prize road school software square station street university
"""
STREET_SUFFIXES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Terrace Way"
)

EMAIL_TLDS = "com de edu es eu fr gov info io net nz org uk"
ROLE_MAILBOXES = "abuse admin info no-reply noreply postmaster sales support webmaster"

# Prefixes of card numbers from the major networks and of API keys from well-known services.
CARD_PREFIXES = "2[2-7] 3[4-8] 4 5[1-5] 6011 62 65"
API_KEY_PREFIXES = "AIza AKIA ASIA gh[opsu]_ glpat- sk[-_] xox[abp]-"

CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 54 61 64 81 86 91"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"

# Keywords indicating that the following number or code is not a personal identifier.
NON_PII_KEYWORDS = "article build checksum commit invoice isbn item model order part release serial sku tracking version"
