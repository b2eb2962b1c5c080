"""Reference phrases for licence notice detection: the common names and standard clauses of each licence family."""

# Names and SPDX identifiers for each licence family.
LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "apache": [
        "Apache License",
        "Apache Licence",
        "Apache Software License",
        "Apache-2.0",
    ],
    "bsd": [
        "BSD License",
        "BSD Licence",
        "BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-Clause BSD",
    ],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ],
    "gpl": [
        "GNU General Public License",
        "GNU General Public Licence",
        "GNU GPL",
        "GPL-2",
        "GPL-3",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2",
        "LGPL-3",
    ],
    "mit": ["MIT License", "MIT Licence"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0", "Creative Commons Zero", "Unlicense"],
}

# Clauses that are sufficient to identify a licence family.
LICENSE_CLAUSES = {
    "apache": [
        "You may not use this file except in compliance with the License",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
    ],
    "cc-by": ["creativecommons.org/licenses/by/4.0"],
    "cc-by-nc": ["creativecommons.org/licenses/by-nc"],
    "cc-by-nd": ["creativecommons.org/licenses/by-nd"],
    "cc-by-sa": ["creativecommons.org/licenses/by-sa"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": ["If a copy of the MPL was not distributed with this file"],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ],
}

# Templates for notices that cite a licence by name, and optional version suffixes for the name.
NOTICE_TEMPLATES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {} license",
    "The text is available under {}",
    "This source code is subject to the terms of the {}",
    "Use of this file is governed by the {}",
    "You can redistribute it and/or modify it under the terms of the {}",
    "Published under {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
VERSION_SUFFIXES = [
    "",
    "",
    "",
    " 1.0",
    " 4.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
    " or any later version",
]

# Licences outside the known families, used as training examples for the "unknown" class.
OTHER_LICENSE_NAMES = [
    "Academic Free License",
    "Artistic License",
    "Boost Software License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Open Database License",
    "Open Font License",
    "Open Government Licence",
    "Server Side Public License",
    "zlib License",
]

# Ordinary sentences that share vocabulary with licence notices.
HARD_NEGATIVES = [
    "They studied at MIT and later worked for the general public",
    "The Apache web server was released in a new version",
    "You need a license to drive, and a licence to fish",
    "All seats are reserved, and human rights are for all",
    "The House of Commons praised the creative work of the public library",
    "The software is free and available under the name Mozilla",
    "This source code runs on BSD and GNU systems",
    "The film was distributed under the title of the book, published under a pen name",
    "A licensed nurse may not use this file",
    "The terms of the contract are governed by the law, subject to any later change",
]
