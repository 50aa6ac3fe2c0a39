"""Text templates for licence detection."""

from __future__ import annotations

# Common names and SPDX identifiers of each licence family.
NAMES = {
    "MIT": ["MIT", "MIT License"],
    "Apache": ["Apache-2.0", "Apache License", "Apache License, Version 2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause", "BSD License", "BSD 3-Clause License"],
    "MPL": ["MPL-2.0", "Mozilla Public License", "Mozilla Public License, version 2.0"],
    "GPL": ["GPL-2.0", "GPL-3.0", "GPLv3", "GNU GPL", "GNU General Public License"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0", "GNU LGPL", "GNU Lesser General Public License"],
    "AGPL": ["AGPL-3.0", "GNU AGPL", "GNU Affero General Public License"],
    "CC-BY": ["CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA": [
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "CC-BY-ND": [
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Unlicense"],
}

# Licence grant sentences, with a placeholder for the licence name.
GRANTS = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {} license.",
    "Distributed under the terms of the {}.",
    "Content is available under {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]

# Excerpts from the standard notices, by licence family.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction"
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    **{
        family: [
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {NAMES[family][-1]} as published by the Free Software Foundation"
        ]
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Hard negatives: sentences with similar vocabulary that grant no licence, or an unknown one.
NEAR_MISSES = [
    "She studied at MIT and was released from the program.",
    "The Apache server is available under load.",
    "A driving license is subject to the following conditions.",
    "The general public has all the rights of this work.",
    "All seats are reserved.",
    "The creative commons of a public domain name.",
    "GNU and BSD software is distributed in source and binary forms.",
    "Mozilla released version 2.0, then version 3.0 and version 4.0.",
    *(grant.format("Example") for grant in GRANTS),
]


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for every notice and every combination of name and grant."""
    family_names = [(family, name) for family, names in NAMES.items() for name in names]
    grants = [
        (family, grant.format(name))
        for family, name in family_names
        for grant in GRANTS
    ]
    return grants + [
        (family, notice) for family in NOTICES for notice in NOTICES[family]
    ]
