"""Licence notice templates, and hard negatives that resemble notices but grant no licence."""

from itertools import product

UNKNOWN = "unknown"

# Common spellings of each licence family's name.
_LICENCE_NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "MIT"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 licence",
        "Apache-2.0",
    ],
    "BSD": ["the BSD License", "a BSD-style license", "BSD-3-Clause", "BSD-2-Clause"],
    "ISC": ["the ISC License", "ISC"],
    "MPL": [
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ],
    "EPL": [
        "the Eclipse Public License 2.0",
        "the Eclipse Public License v1.0",
        "EPL-2.0",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0-1.0", "the Unlicense"],
}

# Full names and versions of the GNU licences.
_GNU = {
    "GPL": ("General Public License", ["2", "3"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("Affero General Public License", ["3"]),
}

# Creative Commons licence codes, and the full names of their elements.
_CREATIVE_COMMONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_ELEMENTS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Licence grant statements, with a placeholder for the licence name.
_GRANTS = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "The text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Characteristic sentences from each licence's standard text or header.
_STANDARD_SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software."
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0."
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "This work has been dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} as published by the Free Software Foundation, either version {} of the License, or "
    "(at your option) any later version."
)

# Sentences that mention a licence or share vocabulary with a notice, but are not notices.
_MENTIONS = [
    "The talk compared {} with older agreements.",
    "What is the history of {}?",
    "Critics say that {} is hard to read.",
    "This file is not licensed under {}.",
]
_HARD_NEGATIVES = [
    "You need a licence to drive, and this license must be renewed.",
    "The bar is licensed under local law.",
    "The prisoner was released under the terms of an amnesty.",
    "Researchers at MIT released a study of the general public.",
    "The Apache server was upgraded to version 2.0.",
    "All seats are reserved, and all people have rights.",
    "The gnu is distributed over the plains.",
    "This work is available in the public library.",
    "Permission is granted to leave early.",
    "Send a CC to the commons committee by 4.",
    "Der Zug kommt mit der Post.",
]


def templates() -> dict[str, list[str]]:
    """Return the notice templates for each licence family."""
    by_family = {
        family: list(sentences) for family, sentences in _STANDARD_SENTENCES.items()
    }
    for family, (name, versions) in _GNU.items():
        by_family[family] = [_GNU_HEADER.format(name, version) for version in versions]
    for family, names in _build_licence_names().items():
        by_family.setdefault(family, []).extend(
            grant.format(name) for grant, name in product(_GRANTS, names)
        )
    return by_family


def build_hard_negatives() -> list[str]:
    """Return notice-like sentences that must be classified as unknown."""
    names = [
        name for spellings in _build_licence_names().values() for name in spellings
    ]
    return _HARD_NEGATIVES * 10 + [
        mention.format(name) for mention, name in product(_MENTIONS, names)
    ]


def _build_licence_names() -> dict[str, list[str]]:
    names = dict(_LICENCE_NAMES)
    for family, (name, versions) in _GNU.items():
        formats = [
            f"the GNU {name}, version {{}}",
            f"the GNU {family} v{{}}",
            f"{family}v{{}}",
        ]
        formats += [f"{family}-{{}}.0", f"{family}-{{}}.0-or-later"]
        names[family] = [
            f"the GNU {name}",
            *(f.format(v) for f, v in product(formats, versions)),
        ]
    for code in _CREATIVE_COMMONS:
        full_name = "a Creative Commons " + "-".join(
            _ELEMENTS[part] for part in code.split("-")
        )
        names[f"CC-{code}"] = [f"CC {code}", f"CC {code} 3.0", f"CC {code} 4.0"]
        names[f"CC-{code}"] += [
            f"{full_name} licence",
            f"{full_name} 4.0 International License",
        ]
    return names
