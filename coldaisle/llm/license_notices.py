"""Training examples and reference texts for the license classifier."""

# Standard license notices by family, with names, years and versions removed.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version",
        "Released under the Apache License",
        "Distributed under the terms of the Apache Software License",
        "SPDX-License-Identifier: Apache",
        'Licensed under the Apache License, Version (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "MIT": (
        "Released under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "BSD": (
        "Released under the BSD License",
        "Licensed under the BSD Clause License",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version",
        "Released under the GPL",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version",
        "Released under the LGPL",
        "SPDX-License-Identifier: LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version",
        "Released under the AGPL",
        "SPDX-License-Identifier: AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version",
        "Released under the MPL",
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "CC-BY": (
        "Licensed under CC BY",
        "SPDX-License-Identifier: CC-BY",
        "This work is licensed under a Creative Commons Attribution International License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA",
        "SPDX-License-Identifier: CC-BY-SA",
        "This work is licensed under a Creative Commons Attribution-ShareAlike License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND",
        "SPDX-License-Identifier: CC-BY-ND",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC",
        "Licensed under CC BY-NC-SA",
        "Licensed under CC BY-NC-ND",
        "SPDX-License-Identifier: CC-BY-NC",
        "This work is licensed under a Creative Commons Attribution-NonCommercial License",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "public-domain": (
        "This work has been released into the public domain",
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain",
        "CC0 Universal Public Domain Dedication",
        "SPDX-License-Identifier: Unlicense",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# Phrases that commonly precede a notice of any license family.
NOTICE_PREFIXES = (
    "",
    "Copyright",
    "This work is",
    "This software is",
    "The content of this page is",
    "Except where otherwise noted, the code and the text are",
)

# Sentences that use license vocabulary but are not license notices.
HARD_NEGATIVES = (
    "A driving license is required under the terms of the rental",
    "The doctor is licensed under the laws of the state",
    "The prisoner was released under the terms of the agreement",
    "The album was released under the name of the band",
    "She studied at MIT and wrote software for the library",
    "The Apache web server is running a new version",
    "The gnu is an antelope that the general public can see at the zoo",
    "The general public may not use this road without permission",
    "All seats are reserved and all rights of way remain",
    "Human rights apply to all",
    "Entry is free of charge to any person with a ticket",
    "The House of Commons heard from the creative industries",
    "The public domain name of the server is published by the foundation",
    "This work is part of a program that is subject to the following conditions",
    "Mozilla released a new version of its browser for BSD",
    "Send a copy by CC to the office",
)
