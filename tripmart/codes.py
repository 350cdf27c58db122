"""Vendor, rate and payment codes from the trip data dictionary, and their labels."""

PAYMENT_CARD = 1
PAYMENT_CASH = 2
PAYMENT_NO_CHARGE = 3
PAYMENT_DISPUTE = 4
UNKNOWN_RATE_CODE = 99

# Labels published by the staging layer, followed by the defaults for null and unmapped codes.
VENDORS = {
    1: "Creative Mobile Technologies",
    2: "Curb Mobility",
    6: "Myle Technologies",
    7: "Helix",
}
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}
PAYMENT_TYPES = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_VENDOR = "Autre/Inconnu"
OTHER_RATE_CODE = "Inconnu"
OTHER_PAYMENT_TYPE = "Autre"

# Shorter labels for profiling, keyed by raw column, followed by the default for all other values.
PROFILE_LABELS = {
    "payment_type": {
        0: "Flex Fare",
        1: "Carte bancaire",
        2: "Espèces",
        3: "Sans frais",
        4: "Litige",
        5: "Inconnu",
        6: "Trajet annulé",
    },
    "ratecodeid": {
        1: "Standard",
        2: "JFK",
        3: "Newark",
        4: "Nassau/Westchester",
        5: "Négocié",
        6: "Trajet groupé",
        99: "Null/inconnu",
    },
    "vendorid": {
        1: "Creative Mobile",
        2: "Curb Mobility",
        6: "Myle Technologies",
        7: "Helix",
    },
    "store_and_fwd_flag": {},
}
UNKNOWN_LABEL = "?"
